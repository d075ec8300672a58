-- needs: cut_quarter_dataset
SELECT store_nbr, item_nbr, n_days,
       CAST(row_number() OVER (PARTITION BY store_nbr ORDER BY n_days DESC, item_nbr) AS INTEGER) AS rank
FROM (SELECT store_nbr, item_nbr, count(DISTINCT date) AS n_days FROM cut_quarter_dataset GROUP BY ALL)
WHERE n_days >= 20
