-- needs: build_region_dataset
SELECT r.*, p.class, p.perishable, s.city, s.type, s.cluster
FROM build_region_dataset r
LEFT JOIN (SELECT DISTINCT ON (item_nbr) * FROM products) p ON p.item_nbr = r.item_nbr
LEFT JOIN (SELECT DISTINCT ON (store_nbr) * FROM stores) s ON s.store_nbr = r.store_nbr
