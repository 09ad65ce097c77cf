WITH balances AS (
    SELECT warehouse_code, sku, sum(qty)::BIGINT AS on_hand
    FROM (
        SELECT warehouse_code, sku, qty FROM kept_movements
        UNION ALL
        SELECT warehouse_code, sku, qty FROM resolved_lines WHERE status = 'ok'
    )
    GROUP BY ALL
)
SELECT warehouse_code AS warehouse, sku, on_hand, min_stock,
       if(on_hand <= 0, 'STOCKOUT', if(2 * on_hand <= min_stock, 'CRITICAL', 'WARNING')) AS severity
FROM balances JOIN (SELECT sku, max(min_stock) AS min_stock FROM products GROUP BY sku) USING (sku)
WHERE min_stock > 0 AND on_hand <= min_stock
