-- needs: clean_history, store_weekday_means
SELECT count(*) AS n_test, avg(abs(t.unit_sales - coalesce(m.mean_sales, 0.0))) AS mae
FROM clean_history t
LEFT JOIN store_weekday_means m ON m.store_nbr = t.store_nbr AND m.weekday = isodow(t.date) - 1
WHERE t.date >= DATE '2017-07-01' AND t.unit_sales IS NOT NULL
