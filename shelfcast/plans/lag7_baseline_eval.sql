-- needs: clean_history
SELECT count(*) AS n_test, avg(abs(unit_sales - y_pred)) AS mae FROM (
    SELECT date, unit_sales,
           coalesce(lag(unit_sales, 7) OVER (PARTITION BY store_nbr ORDER BY date, item_nbr, id), 0.0) AS y_pred
    FROM clean_history
) WHERE date >= DATE '2017-07-01' AND unit_sales IS NOT NULL
