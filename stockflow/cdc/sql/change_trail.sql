WITH cells AS (
    SELECT table_name, id, __seq, rowtime, __deleted IS DISTINCT FROM 'true' AS live,
           unnest(['code', 'name', 'warehouse_id', 'sku', 'unit', 'barcode', 'min_stock',
                   'product_id', 'location_id', 'type', 'qty', 'reference_no', 'note', 'user_id'])
               AS field,
           unnest([code, name, warehouse_id::TEXT, sku, unit, barcode, min_stock::TEXT,
                   product_id::TEXT, location_id::TEXT, type, qty::TEXT, reference_no, note,
                   user_id::TEXT]) AS cell
    FROM (SELECT DISTINCT * FROM all_changes)
)
SELECT table_name, __seq AS seq, field, id, lag(cell) OVER history AS old_value, cell AS new_value,
       rowtime AS changed_at
FROM cells
WINDOW history AS (PARTITION BY table_name, id, field ORDER BY __seq)
QUALIFY live AND lag(live) OVER history AND old_value IS DISTINCT FROM cell
