WITH active AS (
    SELECT warehouse_code, sku, greatest(created_at::DATE, DATE '2025-03-01') AS stock_date,
           sum(qty) AS qty
    FROM kept_movements
    WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-07-01'
    GROUP BY ALL
), calendar AS (
    SELECT warehouse_code, sku,
           unnest(range(min(stock_date), DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS stock_date
    FROM active
    GROUP BY warehouse_code, sku
)
SELECT stock_date, warehouse_code, sku, coalesce(qty, 0)::BIGINT AS net_qty,
       (sum(qty) OVER (PARTITION BY warehouse_code, sku ORDER BY stock_date))::BIGINT AS closing_qty
FROM calendar LEFT JOIN active USING (warehouse_code, sku, stock_date)
