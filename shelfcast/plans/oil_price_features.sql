-- needs: ingest_sales_files
SELECT id, s.date, store_nbr, item_nbr, dcoilwtico AS oil_price
FROM ingest_sales_files s
ASOF LEFT JOIN (SELECT date, dcoilwtico FROM oil_prices WHERE dcoilwtico IS NOT NULL AND NOT isnan(dcoilwtico)) p
ON s.date >= p.date
