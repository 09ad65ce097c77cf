WITH business_keys AS (
    SELECT table_name, id, warehouse_id,
           unnest(['duplicate_code', 'duplicate_sku', 'duplicate_barcode']) AS rule,
           unnest([code, sku, barcode]) AS offending_value
    FROM live_rows
), foreign_keys AS (
    SELECT table_name, id, unnest(['warehouse', 'location', 'product']) AS parent,
           unnest([warehouse_id, location_id, product_id]) AS parent_id
    FROM live_rows
)
SELECT table_name, id, rule, offending_value
FROM business_keys
WHERE offending_value IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY table_name, warehouse_id, rule, offending_value) > 1
UNION ALL
SELECT f.table_name, f.id, 'missing_' || parent, parent_id::VARCHAR
FROM foreign_keys f ANTI JOIN live_rows r ON r.table_name = parent || 's' AND r.id = parent_id
WHERE parent_id IS NOT NULL
