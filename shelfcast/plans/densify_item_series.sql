-- needs: cut_quarter_dataset
WITH series AS (SELECT DISTINCT store_nbr, item_nbr FROM cut_quarter_dataset),
days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2014-01-01', DATE '2014-04-01', INTERVAL 1 DAY)),
daily AS (SELECT store_nbr, item_nbr, date, sum(unit_sales) AS v FROM cut_quarter_dataset GROUP BY ALL)
SELECT s.store_nbr, s.item_nbr, d.date, coalesce(daily.v, 0.0) AS unit_sales, daily.store_nbr IS NULL AS filled
FROM series s CROSS JOIN days d
LEFT JOIN daily ON daily.store_nbr = s.store_nbr AND daily.item_nbr = s.item_nbr AND daily.date = d.date
