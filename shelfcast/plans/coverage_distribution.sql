-- needs: build_region_dataset
WITH d AS (
    SELECT store_nbr, item_nbr, CAST(count(DISTINCT date) AS DOUBLE) AS n FROM build_region_dataset GROUP BY ALL
)
SELECT count(n) AS count, avg(n) AS mean, CASE WHEN count(n) >= 2 THEN stddev_samp(n) END AS std, min(n) AS min,
       quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q75, max(n) AS max,
       (SELECT CAST(max(date) - min(date) + 1 AS INTEGER) FROM build_region_dataset) AS expected_days
FROM d
