SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, warehouse_code, sku,
       -sum(qty)::BIGINT AS qty_shipped, count(*) AS movement_count
FROM (
    SELECT *,
           time_bucket(INTERVAL 6 HOUR, rowtime) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM kept_new_movements
    WHERE type = 'out'
)
GROUP BY ALL
