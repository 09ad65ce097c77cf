SELECT 'depot.public.' || table_name AS topic, lsn AS __seq, id,
       if(table_name IN ('warehouses', 'locations'), code, NULL) AS code,
       if(table_name <> 'stock_movements', name, NULL) AS name,
       if(table_name = 'locations', warehouse_id, NULL) AS warehouse_id,
       if(table_name = 'products', COLUMNS('^(sku|unit|barcode|min_stock)$'), NULL) AS '\1',
       if(table_name = 'stock_movements',
          COLUMNS('^(product_id|location_id|type|qty|reference_no|note|user_id)$'), NULL) AS '\1',
       created_at, updated_at, if(op = 'd', 'true', 'false') AS __deleted, op AS __op,
       ts_ms AS __source_ts_ms
FROM (
    SELECT * FROM logged_changes
    UNION ALL BY NAME
    SELECT *, -1 AS lsn, 'r' AS op, epoch_ms(TIMESTAMP '2025-07-01') AS ts_ms FROM exported_rows
)
