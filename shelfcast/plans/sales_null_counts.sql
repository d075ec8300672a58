SELECT column_name, n_null, n_rows FROM (
    SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS n_null, count(*) AS n_rows FROM store_item_sales
    UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL), count(*) FROM store_item_sales
    UNION ALL SELECT 'store_nbr', count(*) FILTER (WHERE store_nbr IS NULL), count(*) FROM store_item_sales
    UNION ALL SELECT 'item_nbr', count(*) FILTER (WHERE item_nbr IS NULL), count(*) FROM store_item_sales
    UNION ALL SELECT 'unit_sales', count(*) FILTER (WHERE unit_sales IS NULL OR isnan(unit_sales)), count(*) FROM store_item_sales
    UNION ALL SELECT 'onpromotion', count(*) FILTER (WHERE onpromotion IS NULL), count(*) FROM store_item_sales
)
