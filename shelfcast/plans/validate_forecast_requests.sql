SELECT request_id, reason IS NULL AS valid, reason FROM (
    SELECT r.request_id,
        CASE
            WHEN r.level IS NULL OR r.level NOT IN ('store', 'family', 'item') THEN 'unknown_level'
            WHEN r.store_nbr NOT IN (SELECT store_nbr FROM stores) THEN 'unknown_store'
            WHEN r.level = 'family' AND r.family IS NULL THEN 'missing_family'
            WHEN r.level = 'item' AND r.item_nbr IS NULL THEN 'missing_item'
            WHEN r.level = 'item' AND (r.min_days IS NULL OR r.min_days < 5 OR r.min_days > 60) THEN 'bad_min_days'
            WHEN r.n_days IS NULL OR r.n_days < 1 OR r.n_days > 30 THEN 'bad_n_days'
            WHEN r.start_date < DATE '2014-01-01' OR r.start_date > DATE '2014-03-31' THEN 'start_outside_quarter'
        END AS reason
    FROM forecast_requests r
)
