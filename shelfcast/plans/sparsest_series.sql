-- needs: build_region_dataset
WITH d AS (
    SELECT store_nbr, item_nbr, count(DISTINCT date) AS n_days FROM build_region_dataset GROUP BY ALL
    ORDER BY n_days, store_nbr, item_nbr LIMIT 1
)
SELECT r.id, r.store_nbr, r.item_nbr, r.date, r.unit_sales, r.onpromotion, d.n_days
FROM build_region_dataset r JOIN d USING (store_nbr, item_nbr)
