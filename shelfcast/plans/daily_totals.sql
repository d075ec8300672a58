-- needs: build_region_dataset
SELECT date, coalesce(sum(unit_sales), 0.0) AS total_sales, count(*) AS n_rows
FROM build_region_dataset GROUP BY date
