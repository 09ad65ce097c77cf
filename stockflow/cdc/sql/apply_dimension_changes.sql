WITH revised AS (
    SELECT w.code AS warehouse_code, p.sku, 'upsert' AS action, max(w.name) AS warehouse_name,
           max(p.name) AS product_name, max(p.unit) AS unit, max(p.min_stock) AS min_stock,
           sum(m.qty)::BIGINT AS on_hand
    FROM stock_movements m
    JOIN merged_rows l ON l.table_name = 'locations' AND l.id = m.location_id
    JOIN merged_rows w ON w.table_name = 'warehouses' AND w.id = l.warehouse_id
    JOIN merged_rows p ON p.table_name = 'products' AND p.id = m.product_id
    WHERE w.code IS NOT NULL AND p.sku IS NOT NULL
    GROUP BY w.code, p.sku
)
(
    SELECT * FROM revised
    EXCEPT
    SELECT warehouse_code, sku, 'upsert', warehouse_name, product_name, unit, min_stock, on_hand
    FROM graded_stock
)
UNION ALL BY NAME
SELECT warehouse_code, sku, 'delete' AS action
FROM graded_stock ANTI JOIN revised USING (warehouse_code, sku)
