SELECT count(*) AS n_rows, CAST(6 AS INTEGER) AS n_columns, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days, count(DISTINCT id) AS n_distinct_ids
FROM store_item_sales
