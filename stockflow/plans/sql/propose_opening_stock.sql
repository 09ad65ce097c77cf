WITH sites AS (
    SELECT w.id, w.code, min(l.id) AS first_bin
    FROM warehouses w JOIN locations l ON l.warehouse_id = w.id
    GROUP BY ALL
)
SELECT s.id AS warehouse_id, p.id AS product_id, s.code AS warehouse_code, p.sku,
       first_bin AS location_id, 'in' AS type, p.min_stock AS qty
FROM sites s, products p
WHERE p.min_stock > 0
  AND NOT EXISTS (FROM kept_movements m WHERE m.warehouse_id = s.id AND m.product_id = p.id)
