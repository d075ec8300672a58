SELECT count(*) AS n_rows, count(dcoilwtico) AS count, avg(dcoilwtico) AS mean,
       CASE WHEN count(dcoilwtico) >= 2 THEN stddev_samp(dcoilwtico) END AS std,
       min(dcoilwtico) AS min,
       quantile_cont(dcoilwtico, 0.25) AS q25, quantile_cont(dcoilwtico, 0.5) AS median,
       quantile_cont(dcoilwtico, 0.75) AS q75, max(dcoilwtico) AS max,
       min(date) AS first_date, max(date) AS last_date
FROM oil_prices
