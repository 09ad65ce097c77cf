SELECT id, product_id, location_id, type, qty, reference_no, note, user_id, created_at, updated_at,
       lsn AS last_lsn
FROM merged_rows
WHERE table_name = 'stock_movements'
