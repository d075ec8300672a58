-- needs: feature_matrix_week3
WITH t AS (
    SELECT id, row_number() OVER (ORDER BY store_nbr, item_nbr, date, id) - 1 AS position, count(*) OVER () AS n
    FROM feature_matrix_week3 WHERE split = 'train'
), b AS (
    SELECT *, n // 3 + CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END AS b1,
              2 * (n // 3) + CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END + CASE WHEN n % 3 > 1 THEN 1 ELSE 0 END AS b2
    FROM t
)
SELECT id, CAST(position AS BIGINT) AS position,
       CAST(CASE WHEN position < b1 THEN 0 WHEN position < b2 THEN 1 ELSE 2 END AS INTEGER) AS fold
FROM b
