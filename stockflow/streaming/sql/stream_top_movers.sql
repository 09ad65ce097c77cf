WITH shipped AS (
    SELECT rowtime::DATE AS ship_date, warehouse_code, sku, -sum(qty)::BIGINT AS qty_shipped
    FROM kept_new_movements
    WHERE type = 'out'
    GROUP BY ALL
)
SELECT ship_date, warehouse_code, (row_number() OVER fastest)::INTEGER AS site_rank, sku,
       qty_shipped
FROM shipped
WHERE qty_shipped > 0
WINDOW fastest AS (PARTITION BY ship_date, warehouse_code ORDER BY qty_shipped DESC, sku)
QUALIFY site_rank <= 10
