-- needs: cut_quarter_dataset
SELECT id, date, store_nbr, item_nbr, family, y_true, y_pred, y_pred - y_true AS error FROM (
    SELECT *, unit_sales AS y_true,
           coalesce(lag(unit_sales, 7) OVER (PARTITION BY store_nbr, item_nbr ORDER BY date, id), 0.0) AS y_pred
    FROM cut_quarter_dataset
) WHERE date >= DATE '2014-03-01'
