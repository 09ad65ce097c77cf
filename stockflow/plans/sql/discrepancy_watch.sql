SELECT id AS movement_id, warehouse_code, sku, product_name, qty AS adjustment_qty,
       reference_no AS opname_ref, note AS reason, created_at AS adjusted_at
FROM kept_movements
WHERE type = 'adjust' AND qty NOT BETWEEN -9 AND 9
