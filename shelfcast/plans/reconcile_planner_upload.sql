-- needs: cut_quarter_dataset, ingest_german_upload
-- Each side's distinct values as one sorted text list; a missing number is a value of its own.
WITH listed AS (
    SELECT date, store_nbr, item_nbr, true AS sold, unit_sales FROM cut_quarter_dataset
    UNION ALL
    SELECT date, store_nbr, item_nbr, false, unit_sales FROM ingest_german_upload
), valued AS (
    SELECT *, CASE WHEN unit_sales IS NULL OR isnan(unit_sales) THEN 'none' ELSE (unit_sales + 0.0)::VARCHAR END AS amount FROM listed
), grouped AS (
    SELECT date, store_nbr, item_nbr, count(*) FILTER (WHERE sold) AS n_sales, count(*) FILTER (WHERE NOT sold) AS n_upload,
           list_sort(list(DISTINCT amount) FILTER (WHERE sold)) AS sales_values,
           list_sort(list(DISTINCT amount) FILTER (WHERE NOT sold)) AS upload_values
    FROM valued GROUP BY date, store_nbr, item_nbr
)
SELECT date, store_nbr, item_nbr, n_sales, n_upload,
       CASE WHEN n_upload = 0 THEN 'only_sales' WHEN n_sales = 0 THEN 'only_upload'
            WHEN sales_values = upload_values THEN 'equal' ELSE 'different' END AS status
FROM grouped
