WITH balances AS (
    SELECT w.code AS warehouse_code, p.sku, max(w.name) AS warehouse_name,
           max(p.name) AS product_name, max(p.unit) AS unit, max(p.min_stock) AS min_stock,
           sum(coalesce(m.qty, 0))::BIGINT AS on_hand,
           date_trunc('millisecond', max(m.created_at)) AS last_movement_at
    FROM merged_rows m
    JOIN merged_rows l ON l.table_name = 'locations' AND l.id = m.location_id
    JOIN merged_rows w ON w.table_name = 'warehouses' AND w.id = l.warehouse_id
    JOIN merged_rows p ON p.table_name = 'products' AND p.id = m.product_id
    WHERE m.table_name = 'stock_movements' AND w.code IS NOT NULL AND p.sku IS NOT NULL
    GROUP BY w.code, p.sku
)
SELECT *,
       CASE WHEN min_stock > 0 AND on_hand <= min_stock THEN
           if(on_hand <= 0, 'STOCKOUT', if(2 * on_hand <= min_stock, 'CRITICAL', 'WARNING'))
       END AS severity
FROM balances
