-- needs: ingest_sales_files
-- The whole de-duplicated fact, flags filled and returns at zero.
SELECT id, date, store_nbr, item_nbr,
       CASE WHEN unit_sales < 0 THEN 0.0 ELSE unit_sales END AS unit_sales,
       coalesce(onpromotion, false) AS onpromotion
FROM ingest_sales_files
