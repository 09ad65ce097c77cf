SELECT id, product_id, location_id, type, qty, reference_no, note, user_id, created_at, updated_at,
       __seq AS seq
FROM live_rows
WHERE table_name = 'stock_movements'
