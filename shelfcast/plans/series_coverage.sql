SELECT store_nbr, item_nbr, count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
FROM store_item_sales GROUP BY store_nbr, item_nbr
