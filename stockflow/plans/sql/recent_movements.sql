SELECT id, product_id, location_id, type, qty, reference_no, created_at
FROM stock_movements
QUALIFY row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) <= 20
