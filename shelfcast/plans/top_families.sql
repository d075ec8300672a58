SELECT family, n_items, CAST(row_number() OVER (ORDER BY n_items DESC, family ASC) AS INTEGER) AS rank
FROM (
    SELECT family, count(DISTINCT item_nbr) AS n_items FROM products
    WHERE family IS NOT NULL GROUP BY family
) ORDER BY n_items DESC, family ASC LIMIT 3
