-- Ledger movements whose bin, site and product exist, with their details.
SELECT m.*, l.code AS location_code, w.id AS warehouse_id, w.code AS warehouse_code,
       w.name AS warehouse_name, p.sku, p.name AS product_name, p.unit, p.min_stock
FROM stock_movements m
JOIN locations l ON l.id = m.location_id
JOIN warehouses w ON w.id = l.warehouse_id
JOIN products p ON p.id = m.product_id
