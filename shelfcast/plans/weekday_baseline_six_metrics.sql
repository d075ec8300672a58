-- needs: quarter_weekday_predictions
SELECT avg(abs(y_pred - unit_sales)) AS MAE, sqrt(avg((y_pred - unit_sales) ^ 2)) AS RMSE,
       avg(y_pred - unit_sales) AS BIAS, median(abs(y_pred - unit_sales)) AS MAD,
       median(abs(y_pred - unit_sales)) / (median(abs(unit_sales)) + 1e-9) AS rMAD,
       100 * avg(abs(y_pred - unit_sales) / (abs(unit_sales) + 1e-9)) AS MAPE
FROM quarter_weekday_predictions
