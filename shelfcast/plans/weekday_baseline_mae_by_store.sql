-- needs: quarter_weekday_predictions
SELECT store_nbr, count(*) AS n_test, avg(abs(unit_sales - y_pred)) AS mae
FROM quarter_weekday_predictions GROUP BY store_nbr
