-- needs: cut_quarter_dataset
WITH m AS (
    SELECT store_nbr, isodow(date) - 1 AS weekday, avg(unit_sales) AS mean_sales
    FROM cut_quarter_dataset WHERE date < DATE '2014-03-01' GROUP BY 1, 2
)
SELECT t.*, coalesce(m.mean_sales, 0.0) AS y_pred
FROM cut_quarter_dataset t LEFT JOIN m ON m.store_nbr = t.store_nbr AND m.weekday = isodow(t.date) - 1
WHERE t.date >= DATE '2014-03-01' AND t.unit_sales IS NOT NULL
