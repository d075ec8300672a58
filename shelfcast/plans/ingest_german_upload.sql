SELECT d AS date, filialnr AS store_nbr, artikelnr AS item_nbr, stueckzahlen AS unit_sales,
       aktion AS onpromotion, familie AS family
FROM (
    SELECT *,
           CASE WHEN regexp_matches(datum, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
                THEN CAST(try_strptime(substr(datum, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM filial_upload
)
WHERE d BETWEEN DATE '2014-01-01' AND DATE '2014-03-31'
