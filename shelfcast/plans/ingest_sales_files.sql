-- The sales fact, one row per delivered id, NaN sales as null.
SELECT DISTINCT ON (id)
    id, date, store_nbr, item_nbr,
    CASE WHEN isnan(unit_sales) THEN NULL ELSE unit_sales END AS unit_sales,
    onpromotion
FROM store_item_sales
