WITH checked AS (
    SELECT * FROM (
        SELECT 'warehouse_changes' AS table_name, * FROM warehouse_changes
        UNION ALL BY NAME SELECT 'location_changes' AS table_name, * FROM location_changes
        UNION ALL BY NAME SELECT 'product_changes' AS table_name, * FROM product_changes
        UNION ALL BY NAME SELECT 'movement_changes' AS table_name, * FROM movement_changes
        UNION ALL BY NAME SELECT 'proposed_movements' AS table_name, * FROM proposed_movements
    )
    WHERE __deleted IS DISTINCT FROM 'true'
)
SELECT DISTINCT table_name, coalesce(__seq, line_id) AS row_key, field, rule
FROM checked, LATERAL (VALUES
    ('created_at', 'required', table_name = 'movement_changes' AND created_at IS NULL),
    ('sku', 'required', line_id IS NOT NULL AND sku IS NULL),
    ('warehouse_code', 'required', line_id IS NOT NULL AND warehouse_code IS NULL),
    ('type', 'required', line_id IS NOT NULL AND type IS NULL),
    ('qty', 'required', line_id IS NOT NULL AND qty IS NULL),
    ('type', 'enum', type NOT IN ('in', 'out', 'adjust')),
    ('qty', 'sign', type = 'out' AND qty > 0 OR type = 'in' AND qty < 0),
    ('type', 'length', length(type) > 10),
    ('code', 'length', length(code) > 20),
    ('warehouse_code', 'length', length(warehouse_code) > 20),
    ('unit', 'length', length(unit) > 20),
    ('sku', 'length', length(sku) > 50),
    ('barcode', 'length', length(barcode) > 64),
    ('reference_no', 'length', length(reference_no) > 100),
    ('name', 'length', length(name) > 255)
) AS checks(field, rule, broken)
WHERE broken
