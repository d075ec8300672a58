-- needs: store_total_series, store_family_series
SELECT level, store_nbr, family, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS present_days,
       date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS missing_days
FROM (
    SELECT 'store' AS level, store_nbr, NULL::VARCHAR AS family, date FROM store_total_series
    UNION ALL
    SELECT 'family', store_nbr, family, date FROM store_family_series
)
GROUP BY level, store_nbr, family
