SELECT store_nbr, city, type, cluster FROM stores WHERE state = 'Guayas' ORDER BY store_nbr
