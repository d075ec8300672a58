-- needs: ingest_sales_files
WITH tot AS (
    SELECT store_nbr, date, coalesce(sum(CASE WHEN unit_sales < 0 THEN 0.0 ELSE unit_sales END), 0.0) AS total
    FROM ingest_sales_files GROUP BY store_nbr, date
), d AS (
    SELECT store_nbr, date, total - lag(total) OVER (PARTITION BY store_nbr ORDER BY date) AS diff,
           row_number() OVER (PARTITION BY store_nbr ORDER BY date) AS rn
    FROM tot
), x AS (
    SELECT store_nbr, row_number() OVER (PARTITION BY store_nbr ORDER BY date) AS t,
           diff - avg(diff) OVER (PARTITION BY store_nbr) AS z, count(*) OVER (PARTITION BY store_nbr) AS n
    FROM d WHERE rn > 1
), den AS (SELECT store_nbr, sum(z * z) AS d, any_value(n) AS n FROM x GROUP BY store_nbr),
lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(0, 31)),
num AS (
    SELECT a.store_nbr, l.lag, coalesce(sum(a.z * b.z), 0.0) AS s
    FROM lags l JOIN x a ON TRUE LEFT JOIN x b ON b.store_nbr = a.store_nbr AND b.t = a.t - l.lag
    GROUP BY a.store_nbr, l.lag
), acf AS (
    SELECT num.store_nbr, num.lag, CASE WHEN den.d <> 0 THEN num.s / den.d END AS acf, den.n
    FROM num JOIN den USING (store_nbr)
)
SELECT store_nbr, lag, acf,
       CASE WHEN lag = 0 THEN 0.0
            WHEN lag = 1 OR acf IS NOT NULL THEN 1.959964 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END)
                 OVER (PARTITION BY store_nbr ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band,
       CAST(n AS BIGINT) AS n
FROM acf
