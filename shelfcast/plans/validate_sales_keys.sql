-- needs: ingest_sales_files
SELECT date, store_nbr, item_nbr, count(DISTINCT id) AS n_ids, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT unit_sales) AS n_sales_values
FROM ingest_sales_files
GROUP BY date, store_nbr, item_nbr
HAVING count(DISTINCT id) >= 2
