-- needs: ingest_sales_files
-- Guayas stores, cleaned, with family, top three catalogue families.
WITH top_fam AS (
    SELECT family FROM products WHERE family IS NOT NULL
    GROUP BY family ORDER BY count(DISTINCT item_nbr) DESC, family ASC LIMIT 3
), items AS (
    SELECT DISTINCT ON (item_nbr) item_nbr, family FROM products
)
SELECT s.id, s.date, s.store_nbr, s.item_nbr,
       CASE WHEN s.unit_sales < 0 THEN 0.0 ELSE s.unit_sales END AS unit_sales,
       coalesce(s.onpromotion, false) AS onpromotion,
       i.family
FROM ingest_sales_files s
JOIN items i ON i.item_nbr = s.item_nbr
WHERE s.store_nbr IN (SELECT store_nbr FROM stores WHERE state = 'Guayas')
  AND i.family IN (SELECT family FROM top_fam)
