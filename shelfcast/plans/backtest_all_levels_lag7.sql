-- needs: level_series_lag7, eligible_items
SELECT level, store_nbr, family, item_nbr, CAST(position AS INTEGER) AS position, date, y_pred, unit_sales AS y_true FROM (
    SELECT *, row_number() OVER (PARTITION BY level, store_nbr, family, item_nbr ORDER BY date, id) AS position
    FROM level_series_lag7 l
    WHERE date >= DATE '2014-03-01'
      AND (level <> 'item' OR EXISTS (SELECT 1 FROM eligible_items e WHERE e.store_nbr = l.store_nbr AND e.item_nbr = l.item_nbr))
) WHERE position <= 7
