-- needs: cut_quarter_dataset
WITH q AS (
    SELECT *, CASE WHEN date < DATE '2014-03-01' THEN 'train' ELSE 'test' END AS split FROM cut_quarter_dataset
)
SELECT q.id, q.date, q.unit_sales, q.split, q.store_nbr, q.item_nbr, q.onpromotion,
       CAST(isodow(q.date) - 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN isodow(q.date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(month(q.date) AS INTEGER) AS month,
       coalesce(lag(q.unit_sales, 1) OVER w, 0.0) AS lag_1,
       coalesce(lag(q.unit_sales, 7) OVER w, 0.0) AS lag_7,
       CASE WHEN count(q.unit_sales) OVER r = 7 THEN avg(q.unit_sales) OVER r ELSE 0.0 END AS roll_mean_7,
       p.perishable, p.class, s.cluster
FROM q
LEFT JOIN (SELECT DISTINCT ON (item_nbr) * FROM products) p ON p.item_nbr = q.item_nbr
LEFT JOIN (SELECT DISTINCT ON (store_nbr) * FROM stores) s ON s.store_nbr = q.store_nbr
WINDOW w AS (PARTITION BY q.store_nbr, q.item_nbr, q.split ORDER BY q.date, q.id),
       r AS (PARTITION BY q.store_nbr, q.item_nbr, q.split ORDER BY q.date, q.id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
