SELECT m.id AS movement_id, site.code AS warehouse_code, product.sku, product.name AS product_name,
       m.qty AS adjustment_qty, m.reference_no AS opname_ref, m.note AS reason,
       m.created_at AS adjusted_at
FROM live_rows m
JOIN live_rows bin ON bin.table_name = 'locations' AND bin.id = m.location_id
JOIN live_rows site ON site.table_name = 'warehouses' AND site.id = bin.warehouse_id
JOIN live_rows product ON product.table_name = 'products' AND product.id = m.product_id
WHERE m.table_name = 'stock_movements' AND m.type = 'adjust' AND m.qty NOT BETWEEN -9 AND 9
