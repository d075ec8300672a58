-- needs: lag7_baseline_per_series
SELECT family, count(*) AS n_rows,
       avg(abs(y_pred - y_true)) AS MAE, sqrt(avg((y_pred - y_true) ^ 2)) AS RMSE, avg(y_pred - y_true) AS BIAS,
       median(abs(y_pred - y_true)) AS MAD, median(abs(y_pred - y_true)) / (median(abs(y_true)) + 1e-9) AS rMAD,
       100 * avg(abs(y_pred - y_true) / (abs(y_true) + 1e-9)) AS MAPE
FROM lag7_baseline_per_series WHERE y_true IS NOT NULL GROUP BY family
