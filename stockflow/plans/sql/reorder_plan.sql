WITH recent AS (
    SELECT warehouse_code, sku, sum(qty_shipped)::BIGINT AS shipped
    FROM shipping_days
    WHERE ship_date BETWEEN DATE '2025-06-03' AND DATE '2025-06-30'
    GROUP BY ALL
)
SELECT warehouse_code, sku, on_hand, min_stock, greatest(shipped, 0) AS shipped_28d,
       28 * greatest(on_hand, 0) / nullif(shipped_28d, 0) AS days_of_cover,
       min_stock + (shipped_28d + 1) // 2 - on_hand AS order_qty
FROM graded_stock LEFT JOIN recent USING (warehouse_code, sku)
WHERE min_stock > 0 AND order_qty > 0
