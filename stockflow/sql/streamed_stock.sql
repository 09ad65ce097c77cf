-- Stock per site and SKU according to the change topics alone.
SELECT w.code AS warehouse_code, p.sku, max(w.name) AS warehouse_name, max(p.name) AS product_name,
       max(p.unit) AS unit, max(p.min_stock) AS min_stock, sum(m.qty)::BIGINT AS on_hand,
       date_trunc('millisecond', max(m.created_at)) AS last_movement_at
FROM live_rows m
JOIN live_rows l ON l.table_name = 'locations' AND l.id = m.location_id
JOIN live_rows w ON w.table_name = 'warehouses' AND w.id = l.warehouse_id
JOIN live_rows p ON p.table_name = 'products' AND p.id = m.product_id
WHERE m.table_name = 'stock_movements'
GROUP BY w.code, p.sku
