SELECT date_trunc('hour', created_at) AS window_start,
       date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       warehouse_code, sku, -sum(qty)::BIGINT AS qty_shipped, count(*) AS movement_count
FROM kept_movements
WHERE type = 'out' AND created_at IS NOT NULL
GROUP BY ALL
