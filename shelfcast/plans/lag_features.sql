-- needs: cut_quarter_dataset
SELECT id, store_nbr, item_nbr, date, unit_sales,
       coalesce(lag(unit_sales, 1) OVER w, 0.0) AS lag_1,
       coalesce(lag(unit_sales, 7) OVER w, 0.0) AS lag_7
FROM cut_quarter_dataset
WINDOW w AS (PARTITION BY store_nbr, item_nbr ORDER BY date, id)
