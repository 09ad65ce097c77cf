WITH known AS (
    SELECT *
    FROM all_changes
    JOIN range(TIMESTAMP '2025-04-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) AS months(cutoff)
      ON rowtime < cutoff
    QUALIFY row_number() OVER (PARTITION BY cutoff, table_name, id ORDER BY __seq DESC) = 1
        AND __deleted IS DISTINCT FROM 'true'
)
SELECT m.cutoff, w.code AS warehouse_code, p.sku, sum(m.qty)::BIGINT AS on_hand,
       max(p.min_stock) AS min_stock
FROM known m
JOIN known l ON l.cutoff = m.cutoff AND l.table_name = 'locations' AND l.id = m.location_id
JOIN known w ON w.cutoff = m.cutoff AND w.table_name = 'warehouses' AND w.id = l.warehouse_id
JOIN known p ON p.cutoff = m.cutoff AND p.table_name = 'products' AND p.id = m.product_id
WHERE m.table_name = 'stock_movements'
GROUP BY ALL
