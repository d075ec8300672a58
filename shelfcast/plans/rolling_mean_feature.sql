-- needs: cut_quarter_dataset
SELECT id, store_nbr, item_nbr, date,
       CASE WHEN count(unit_sales) OVER w = 7 THEN avg(unit_sales) OVER w ELSE 0.0 END AS roll_mean_7
FROM cut_quarter_dataset
WINDOW w AS (PARTITION BY store_nbr, item_nbr ORDER BY date, id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
