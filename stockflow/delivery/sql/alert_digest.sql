SELECT warehouse_code, count(*) OVER site AS site_alerts,
       (sum(shortfall) OVER site)::BIGINT AS site_shortfall,
       (row_number() OVER (site ORDER BY shortfall DESC, sku))::INTEGER AS line_no,
       sku, product_name, unit, on_hand, shortfall
FROM graded_stock
WHERE severity = 'WARNING'
WINDOW site AS (PARTITION BY warehouse_code)
QUALIFY line_no <= 10
