-- needs: cut_quarter_dataset
SELECT store_nbr, family, CAST(row_number() OVER (PARTITION BY store_nbr ORDER BY family) AS INTEGER) AS rank, n_rows
FROM (SELECT store_nbr, family, count(*) AS n_rows FROM cut_quarter_dataset WHERE family IS NOT NULL GROUP BY ALL)
