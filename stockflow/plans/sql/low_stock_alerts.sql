SELECT warehouse_code, sku, warehouse_name, product_name, unit, on_hand, min_stock, shortfall,
       severity, last_movement_at AS detected_at
FROM graded_stock
WHERE severity IS NOT NULL
