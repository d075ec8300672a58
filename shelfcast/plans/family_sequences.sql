-- needs: build_region_dataset
WITH q AS (SELECT * FROM build_region_dataset WHERE date BETWEEN DATE '2014-01-01' AND DATE '2014-03-31'),
fam AS (SELECT DISTINCT family FROM q),
days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2014-01-01', DATE '2014-04-01', INTERVAL 1 DAY)),
daily AS (SELECT family, date, sum(unit_sales) AS v FROM q GROUP BY ALL),
dense AS (
    SELECT f.family, d.date, coalesce(daily.v, 0.0) AS y
    FROM fam f CROSS JOIN days d LEFT JOIN daily ON daily.family = f.family AND daily.date = d.date
),
w AS (
    SELECT family, date, list(y) OVER (PARTITION BY family ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS x, y
    FROM dense
)
SELECT family, date, x, y, CASE WHEN date < DATE '2014-03-01' THEN 'train' ELSE 'test' END AS split
FROM w WHERE len(x) = 14
