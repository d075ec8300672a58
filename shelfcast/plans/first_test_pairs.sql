-- needs: lag7_baseline_per_series
SELECT CAST(row_number() OVER (ORDER BY store_nbr, item_nbr, date, id) AS INTEGER) AS position,
       id, date, store_nbr, item_nbr, y_true, y_pred
FROM lag7_baseline_per_series ORDER BY store_nbr, item_nbr, date, id LIMIT 200
