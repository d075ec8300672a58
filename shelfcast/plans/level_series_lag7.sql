-- needs: cut_quarter_dataset
-- Every series of the three forecast levels with the seven-rows-back prediction.
WITH s AS (
    SELECT 'store' AS level, store_nbr, CAST(NULL AS VARCHAR) AS family, CAST(-1 AS BIGINT) AS item_nbr,
           CAST(NULL AS BIGINT) AS id, date, coalesce(sum(unit_sales), 0.0) AS unit_sales
    FROM cut_quarter_dataset GROUP BY store_nbr, date
    UNION ALL
    SELECT 'family', store_nbr, family, CAST(-1 AS BIGINT), CAST(NULL AS BIGINT), date, coalesce(sum(unit_sales), 0.0)
    FROM cut_quarter_dataset GROUP BY store_nbr, family, date
    UNION ALL
    SELECT 'item', store_nbr, CAST(NULL AS VARCHAR), item_nbr, id, date, unit_sales FROM cut_quarter_dataset
)
SELECT *,
       coalesce(lag(unit_sales, 7) OVER (PARTITION BY level, store_nbr, family, item_nbr ORDER BY date, id), 0.0) AS y_pred,
       CASE WHEN level = 'item' THEN count(DISTINCT date) OVER (PARTITION BY level, store_nbr, family, item_nbr) END AS n_days
FROM s
