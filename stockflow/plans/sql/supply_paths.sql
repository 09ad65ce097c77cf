WITH RECURSIVE placed AS (
    SELECT DISTINCT product_id, warehouse_id, type, reference_no
    FROM stock_movements m JOIN locations l ON l.id = m.location_id
), links AS (
    SELECT DISTINCT product_id, a.warehouse_id AS sender, b.warehouse_id AS receiver
    FROM placed a JOIN placed b USING (product_id, reference_no)
    WHERE a.type = 'out' AND b.type = 'in' AND starts_with(reference_no, 'TR-')
), walks(product_id, warehouse_id, hops, origin) AS (
    SELECT product_id, warehouse_id, 0, warehouse_id
    FROM placed
    WHERE type = 'in' AND starts_with(reference_no, 'PO-')
    UNION
    SELECT w.product_id, receiver, hops + 1, origin
    FROM walks w JOIN links ON links.product_id = w.product_id AND sender = w.warehouse_id
    WHERE hops < (SELECT count(DISTINCT warehouse_id) FROM placed)
)
SELECT product_id, warehouse_id, min(hops) AS hops,
       first(origin ORDER BY hops, origin) AS origin_warehouse_id
FROM (SELECT DISTINCT product_id, warehouse_id FROM placed)
LEFT JOIN walks USING (product_id, warehouse_id)
GROUP BY product_id, warehouse_id
