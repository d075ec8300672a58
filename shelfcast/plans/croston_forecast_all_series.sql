-- needs: ingest_sales_files
-- The smoothed values in closed form: the i-th of n has the weight 0.1 * 0.9^(n-i), the first 0.9^(n-1).
WITH totals AS (
    SELECT store_nbr, item_nbr, date, sum(greatest(unit_sales, 0)) AS total
    FROM ingest_sales_files WHERE unit_sales IS NOT NULL GROUP BY ALL
), demands AS (
    SELECT *, row_number() OVER series AS i, date - lag(date) OVER series AS gap, count(*) OVER (PARTITION BY store_nbr, item_nbr) AS m
    FROM totals WHERE total > 0 WINDOW series AS (PARTITION BY store_nbr, item_nbr ORDER BY date)
), smoothed AS (
    SELECT store_nbr, item_nbr, count(*) AS m,
           sum(total * CASE WHEN i = 1 THEN 0.9::DOUBLE ^ (m - 1) ELSE 0.1::DOUBLE * 0.9::DOUBLE ^ (m - i) END) AS demand_size,
           sum(gap * CASE WHEN i = 2 THEN 0.9::DOUBLE ^ (m - 2) ELSE 0.1::DOUBLE * 0.9::DOUBLE ^ (m - i) END) FILTER (WHERE i > 1) AS demand_interval
    FROM demands GROUP BY ALL
)
SELECT store_nbr, item_nbr, coalesce(m, 0) AS n_demand_days, demand_size, demand_interval, demand_size / demand_interval AS daily_forecast
FROM (SELECT DISTINCT store_nbr, item_nbr FROM ingest_sales_files) LEFT JOIN smoothed USING (store_nbr, item_nbr)
