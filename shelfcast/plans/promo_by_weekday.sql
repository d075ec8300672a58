-- needs: build_region_dataset
SELECT CAST(isodow(date) - 1 AS INTEGER) AS weekday, onpromotion, avg(unit_sales) AS mean_sales, count(*) AS n_rows
FROM build_region_dataset GROUP BY 1, 2
