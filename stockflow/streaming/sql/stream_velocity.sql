SELECT date_trunc('hour', rowtime) AS window_start,
       date_trunc('hour', rowtime) + INTERVAL 1 HOUR AS window_end,
       warehouse_code, sku, -sum(qty)::BIGINT AS qty_shipped, count(*) AS movement_count
FROM kept_new_movements
WHERE type = 'out'
GROUP BY ALL
