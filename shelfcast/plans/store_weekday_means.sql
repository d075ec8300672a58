-- needs: clean_history
SELECT store_nbr, CAST(isodow(date) - 1 AS INTEGER) AS weekday, avg(unit_sales) AS mean_sales, count(*) AS n_rows
FROM clean_history WHERE date < DATE '2017-07-01' GROUP BY 1, 2
