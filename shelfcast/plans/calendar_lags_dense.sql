-- needs: densify_item_series
SELECT store_nbr, item_nbr, date, unit_sales,
       coalesce(lag(unit_sales, 1) OVER w, 0.0) AS lag_1,
       coalesce(lag(unit_sales, 7) OVER w, 0.0) AS lag_7,
       CASE WHEN count(unit_sales) OVER r = 7 THEN avg(unit_sales) OVER r ELSE 0.0 END AS roll_mean_7
FROM densify_item_series
WINDOW w AS (PARTITION BY store_nbr, item_nbr ORDER BY date),
       r AS (PARTITION BY store_nbr, item_nbr ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
