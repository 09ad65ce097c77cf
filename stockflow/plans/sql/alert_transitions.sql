WITH states AS (
    SELECT c.* EXCLUDE (min_stock), s.min_stock, s.min_stock > 0 AND balance <= s.min_stock AS low
    FROM card_lines c JOIN graded_stock s USING (warehouse_code, sku)
)
SELECT id AS movement_id, warehouse_code, sku, if(low, 'raised', 'cleared') AS transition,
       balance AS on_hand, min_stock,
       CASE WHEN NOT low THEN NULL
            WHEN balance <= 0 THEN 'STOCKOUT'
            WHEN 2 * balance <= min_stock THEN 'CRITICAL'
            ELSE 'WARNING' END AS severity,
       created_at AS crossed_at
FROM states
QUALIFY low <> lag(low, 1, false) OVER (PARTITION BY warehouse_code, sku ORDER BY line_no)
