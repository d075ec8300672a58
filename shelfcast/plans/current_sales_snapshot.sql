-- needs: ingest_sales_files
SELECT date, store_nbr, item_nbr, id, unit_sales, onpromotion, n_versions FROM (
    SELECT *, count(*) OVER same_key AS n_versions, max(id) OVER same_key AS newest
    FROM ingest_sales_files
    WINDOW same_key AS (PARTITION BY date, store_nbr, item_nbr)
) WHERE id = newest
