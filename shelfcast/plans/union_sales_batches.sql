-- needs: cut_quarter_dataset, ingest_german_upload
SELECT date, store_nbr, item_nbr, unit_sales, onpromotion, family, 'sales' AS source FROM cut_quarter_dataset
UNION ALL
SELECT date, store_nbr, item_nbr, unit_sales, onpromotion, family, 'upload' AS source FROM ingest_german_upload
