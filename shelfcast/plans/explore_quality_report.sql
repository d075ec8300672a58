-- needs: build_region_dataset
WITH r AS (SELECT * FROM build_region_dataset),
cov AS (SELECT count(DISTINCT date) AS n FROM r GROUP BY store_nbr, item_nbr)
SELECT 'shape' AS section, 'rows' AS name, CAST(count(*) AS DOUBLE) AS value FROM r
UNION ALL SELECT 'shape', 'columns', 7.0
UNION ALL SELECT 'calendar', 'expected_days', CAST(max(date) - min(date) + 1 AS DOUBLE) FROM r
UNION ALL SELECT 'promotion', 'true', avg(unit_sales) FILTER (WHERE onpromotion) FROM r
UNION ALL SELECT 'promotion', 'false', avg(unit_sales) FILTER (WHERE NOT onpromotion) FROM r
UNION ALL SELECT 'nulls', 'id', count(*) FILTER (WHERE id IS NULL) FROM r
UNION ALL SELECT 'nulls', 'date', count(*) FILTER (WHERE date IS NULL) FROM r
UNION ALL SELECT 'nulls', 'store_nbr', count(*) FILTER (WHERE store_nbr IS NULL) FROM r
UNION ALL SELECT 'nulls', 'item_nbr', count(*) FILTER (WHERE item_nbr IS NULL) FROM r
UNION ALL SELECT 'nulls', 'unit_sales', count(*) FILTER (WHERE unit_sales IS NULL) FROM r
UNION ALL SELECT 'nulls', 'onpromotion', count(*) FILTER (WHERE onpromotion IS NULL) FROM r
UNION ALL SELECT 'nulls', 'family', count(*) FILTER (WHERE family IS NULL) FROM r
UNION ALL SELECT 'coverage', 'series', CAST(count(*) AS DOUBLE) FROM cov
UNION ALL SELECT 'coverage', 'min_days', CAST(min(n) AS DOUBLE) FROM cov
UNION ALL SELECT 'coverage', 'mean_days', avg(n) FROM cov
UNION ALL SELECT 'coverage', 'max_days', CAST(max(n) AS DOUBLE) FROM cov
UNION ALL SELECT 'weekday', CAST(d AS VARCHAR), coalesce(sum(unit_sales), 0.0) FROM range(7) AS w(d) LEFT JOIN r ON isodow(date) - 1 = d GROUP BY d
