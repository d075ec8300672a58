-- needs: build_region_dataset
SELECT * FROM build_region_dataset
WHERE date BETWEEN DATE '2014-01-01' AND DATE '2014-03-31'
