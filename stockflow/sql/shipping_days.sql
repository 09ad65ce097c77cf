-- Units shipped per site, SKU and day.
SELECT warehouse_code, sku, created_at::DATE AS ship_date, -sum(qty)::BIGINT AS qty_shipped,
       max(min_stock) AS min_stock
FROM kept_movements
WHERE type = 'out' AND created_at IS NOT NULL
GROUP BY ALL
