-- needs: cut_quarter_dataset
SELECT store_nbr, item_nbr, CAST(position AS INTEGER) AS position, id, date, unit_sales FROM (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, item_nbr ORDER BY date, id) AS position
    FROM cut_quarter_dataset WHERE date >= DATE '2014-03-01'
) WHERE position <= 7
