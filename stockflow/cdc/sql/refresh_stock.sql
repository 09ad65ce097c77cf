WITH refreshed AS (
    SELECT w.code AS warehouse_code, p.sku, sum(coalesce(m.qty, 0))::BIGINT AS on_hand
    FROM merged_rows m
    JOIN locations l ON l.id = m.location_id
    JOIN warehouses w ON w.id = l.warehouse_id
    JOIN products p ON p.id = m.product_id
    WHERE m.table_name = 'stock_movements'
    GROUP BY ALL
)
SELECT warehouse_code, sku, s.on_hand AS old_on_hand, r.on_hand AS new_on_hand
FROM graded_stock s FULL JOIN refreshed r USING (warehouse_code, sku)
WHERE s.on_hand IS DISTINCT FROM r.on_hand
