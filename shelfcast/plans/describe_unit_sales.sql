-- needs: ingest_sales_files
SELECT count(unit_sales) AS count, avg(unit_sales) AS mean,
       CASE WHEN count(unit_sales) >= 2 THEN stddev_samp(unit_sales) END AS std,
       min(unit_sales) AS min,
       quantile_cont(unit_sales, 0.25) AS q25, quantile_cont(unit_sales, 0.5) AS median,
       quantile_cont(unit_sales, 0.75) AS q75, max(unit_sales) AS max
FROM ingest_sales_files
