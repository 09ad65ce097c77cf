-- Stock per site and SKU, with a severity where it is low.
SELECT *, min_stock - on_hand AS shortfall,
       CASE WHEN min_stock <= 0 OR on_hand > min_stock THEN NULL
            WHEN on_hand <= 0 THEN 'STOCKOUT'
            WHEN 2 * on_hand <= min_stock THEN 'CRITICAL'
            ELSE 'WARNING' END AS severity
FROM (
    SELECT warehouse_code, sku, max(warehouse_name) AS warehouse_name,
           max(product_name) AS product_name, max(unit) AS unit, max(min_stock) AS min_stock,
           sum(qty)::BIGINT AS on_hand,
           date_trunc('millisecond', max(created_at)) AS last_movement_at
    FROM kept_movements
    GROUP BY warehouse_code, sku
)
