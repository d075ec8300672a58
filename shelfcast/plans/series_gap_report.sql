SELECT store_nbr, item_nbr,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS expected_days,
       count(DISTINCT date) AS present_days,
       CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days
FROM store_item_sales GROUP BY store_nbr, item_nbr
