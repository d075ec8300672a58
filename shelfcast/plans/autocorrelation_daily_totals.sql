-- needs: differenced_daily_totals
WITH x AS (
    SELECT row_number() OVER (ORDER BY date) AS t, diff - avg(diff) OVER () AS z, count(*) OVER () AS n
    FROM differenced_daily_totals
), den AS (SELECT sum(z * z) AS d, any_value(n) AS n FROM x),
lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(0, 31)),
num AS (
    SELECT l.lag, coalesce(sum(a.z * b.z), 0.0) AS s
    FROM lags l LEFT JOIN x a ON TRUE LEFT JOIN x b ON b.t = a.t - l.lag
    GROUP BY l.lag
), acf AS (
    SELECT num.lag, CASE WHEN den.d <> 0 THEN num.s / den.d END AS acf, den.n FROM num, den
)
SELECT lag, acf,
       CASE WHEN lag = 0 THEN 0.0
            WHEN lag = 1 OR acf IS NOT NULL THEN 1.959964 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END)
                 OVER (ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM acf
