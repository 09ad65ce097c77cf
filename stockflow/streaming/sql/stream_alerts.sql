WITH balances AS (
    SELECT w.code AS warehouse_code, p.sku, max(w.name) AS warehouse_name,
           max(p.name) AS product_name, max(p.unit) AS unit, sum(m.qty)::BIGINT AS on_hand,
           max(p.min_stock) AS min_stock, max(m.created_at) AS moved_at
    FROM live_rows m
    JOIN locations l ON l.id = m.location_id
    JOIN warehouses w ON w.id = l.warehouse_id
    JOIN products p ON p.id = m.product_id
    WHERE m.table_name = 'stock_movements'
    GROUP BY ALL
)
SELECT * EXCLUDE (moved_at), min_stock - on_hand AS shortfall,
       if(on_hand <= 0, 'STOCKOUT', if(2 * on_hand <= min_stock, 'CRITICAL', 'WARNING'))
           AS severity,
       date_trunc('millisecond', moved_at) AS detected_at
FROM balances
WHERE min_stock > 0 AND on_hand <= min_stock
