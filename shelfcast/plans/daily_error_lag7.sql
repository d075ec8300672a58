-- needs: lag7_baseline_per_series
SELECT date, avg(error) AS mean_error, count(*) AS n_rows
FROM lag7_baseline_per_series WHERE error IS NOT NULL GROUP BY date
