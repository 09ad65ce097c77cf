-- Distinct proposed lines with their product, their bin and their first fault.
SELECT *,
       CASE WHEN product_id IS NULL THEN 'unknown_sku'
            WHEN NOT has_site THEN 'unknown_warehouse'
            WHEN location_id IS NULL THEN 'no_bin'
            WHEN type IS NULL OR type NOT IN ('in', 'out', 'adjust') THEN 'bad_type'
            WHEN qty IS NULL THEN 'missing_qty'
            WHEN length(reference_no) > 100 THEN 'long_reference'
            ELSE 'ok' END AS status
FROM (
    SELECT DISTINCT d.*,
           (SELECT min(p.id) FROM products p WHERE p.sku = d.sku) AS product_id,
           EXISTS (SELECT 1 FROM warehouses w WHERE w.code = d.warehouse_code) AS has_site,
           (SELECT min(l.id) FROM locations l JOIN warehouses w ON w.id = l.warehouse_id
            WHERE w.code = d.warehouse_code) AS location_id
    FROM proposed_movements d
)
