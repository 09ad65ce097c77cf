SELECT warehouse_code, sku, max(warehouse_name) AS warehouse_name,
       max(product_name) AS product_name, max(unit) AS unit, max(min_stock) AS min_stock,
       sum(qty)::BIGINT AS on_hand, date_trunc('millisecond', max(created_at)) AS last_movement_at
FROM kept_new_movements
GROUP BY warehouse_code, sku
