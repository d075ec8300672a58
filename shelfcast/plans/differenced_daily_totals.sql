-- needs: cut_quarter_dataset
SELECT date, total_sales, diff FROM (
    SELECT date, total_sales, total_sales - lag(total_sales) OVER (ORDER BY date) AS diff,
           row_number() OVER (ORDER BY date) AS rn
    FROM (SELECT date, coalesce(sum(unit_sales), 0.0) AS total_sales FROM cut_quarter_dataset GROUP BY date)
) WHERE rn > 1
