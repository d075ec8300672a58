-- needs: ingest_sales_files
SELECT CAST(isodow(date) - 1 AS INTEGER) AS weekday, coalesce(sum(unit_sales), 0.0) AS total_sales, count(*) AS n_rows
FROM ingest_sales_files GROUP BY 1
