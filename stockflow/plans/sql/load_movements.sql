WITH ledger AS (
    SELECT product_id, location_id, qty, NULL AS line_id FROM stock_movements
    UNION ALL
    SELECT product_id, location_id, qty, line_id FROM resolved_lines WHERE status = 'ok'
), balances AS (
    SELECT w.code AS warehouse_code, sku, max(min_stock) AS min_stock,
           sum(qty)::BIGINT AS on_hand, count(line_id) AS loaded_lines
    FROM ledger
    JOIN locations l ON l.id = location_id
    JOIN warehouses w ON w.id = warehouse_id
    JOIN products p ON p.id = product_id
    GROUP BY ALL
)
SELECT *,
       CASE WHEN min_stock <= 0 OR on_hand > min_stock THEN NULL
            WHEN on_hand <= 0 THEN 'STOCKOUT'
            WHEN 2 * on_hand <= min_stock THEN 'CRITICAL'
            ELSE 'WARNING' END AS severity
FROM balances
