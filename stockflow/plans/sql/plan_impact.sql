WITH balances AS (
    SELECT plan_id, warehouse_code, sku,
           (SELECT max(p.min_stock) FROM products p WHERE p.sku = r.sku) AS min_stock,
           coalesce(max(s.on_hand), 0) AS old_on_hand,
           coalesce(max(s.on_hand), 0) + sum(qty)::BIGINT AS new_on_hand
    FROM resolved_lines r LEFT JOIN graded_stock s USING (warehouse_code, sku)
    WHERE status = 'ok'
    GROUP BY plan_id, warehouse_code, r.sku
)
SELECT *,
       CASE WHEN min_stock <= 0 OR old_on_hand > min_stock THEN NULL
            WHEN old_on_hand <= 0 THEN 'STOCKOUT'
            WHEN 2 * old_on_hand <= min_stock THEN 'CRITICAL'
            ELSE 'WARNING' END AS old_severity,
       CASE WHEN min_stock <= 0 OR new_on_hand > min_stock THEN NULL
            WHEN new_on_hand <= 0 THEN 'STOCKOUT'
            WHEN 2 * new_on_hand <= min_stock THEN 'CRITICAL'
            ELSE 'WARNING' END AS new_severity
FROM balances
