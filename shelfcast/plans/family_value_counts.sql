-- needs: build_region_dataset
SELECT family, count(*) AS n_rows FROM build_region_dataset WHERE family IS NOT NULL GROUP BY family
