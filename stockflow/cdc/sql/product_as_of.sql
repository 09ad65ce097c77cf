WITH dated AS (
    SELECT *, (SELECT max(p.__seq) FROM product_changes p
               WHERE p.id = m.product_id AND p.rowtime <= m.rowtime) AS in_force
    FROM new_movements m
)
SELECT DISTINCT m.__seq AS seq, m.id AS movement_id, product_id, qty, m.rowtime,
       p.__seq AS product_seq, sku, unit, min_stock
FROM dated m
LEFT JOIN product_changes p ON p.__seq = in_force AND p.__deleted IS DISTINCT FROM 'true'
