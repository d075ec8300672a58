-- needs: cut_quarter_dataset
SELECT id, date, unit_sales, CASE WHEN date < DATE '2014-03-01' THEN 'train' ELSE 'test' END AS split,
       store_nbr, item_nbr, onpromotion,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(month(date) AS INTEGER) AS month,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(0 AS INTEGER) AS perishable,
       coalesce(lag(unit_sales, 1) OVER w, 0.0) AS lag_1,
       coalesce(lag(unit_sales, 7) OVER w, 0.0) AS lag_7,
       CASE WHEN count(unit_sales) OVER r = 7 THEN avg(unit_sales) OVER r ELSE 0.0 END AS roll_mean_7,
       CAST(family = 'BEVERAGES' AS INTEGER) AS "family_BEVERAGES",
       CAST(family = 'CLEANING' AS INTEGER) AS "family_CLEANING",
       CAST(family = 'GROCERY I' AS INTEGER) AS "family_GROCERY I"
FROM cut_quarter_dataset
WINDOW w AS (PARTITION BY store_nbr, item_nbr ORDER BY date, id),
       r AS (PARTITION BY store_nbr, item_nbr ORDER BY date, id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
