-- needs: cut_quarter_dataset
SELECT store_nbr, CAST(-1 AS BIGINT) AS item_nbr, CAST(NULL AS VARCHAR) AS family, date,
       coalesce(sum(unit_sales), 0.0) AS unit_sales
FROM cut_quarter_dataset GROUP BY store_nbr, date
