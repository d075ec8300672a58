-- needs: ingest_sales_files
WITH sold AS (
    SELECT id, date, store_nbr, family, coalesce(onpromotion, false) AS promoted
    FROM ingest_sales_files LEFT JOIN products USING (item_nbr)
), days AS (
    SELECT store_nbr, family, date, count(*) AS n, count(*) FILTER (WHERE promoted) AS n_promoted FROM sold GROUP BY ALL
)
SELECT s.id, s.date, s.store_nbr, s.family, coalesce(sum(d.n_promoted) / sum(d.n), 0.0) AS promo_share_7
FROM sold s LEFT JOIN days d
ON d.store_nbr = s.store_nbr AND d.family IS NOT DISTINCT FROM s.family AND s.date - d.date BETWEEN 1 AND 7
GROUP BY s.id, s.date, s.store_nbr, s.family
