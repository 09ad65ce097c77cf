SELECT id AS movement_id, warehouse_code, warehouse_name, location_code, sku, product_name, unit,
       min_stock, type, qty, reference_no, created_at
FROM kept_movements
