SELECT warehouse_code, sku, shortfall, severity,
       CASE shortfall % 10 WHEN 7 THEN 6 WHEN 8 THEN 3 ELSE 1 END AS attempts,
       CASE shortfall % 10 WHEN 7 THEN 500 WHEN 9 THEN 429 ELSE 200 END AS last_status,
       last_status = 200 AS delivered,
       if(delivered, NULL, format('HTTP {} on attempt {}', last_status, attempts)) AS error
FROM graded_stock
WHERE severity IS NOT NULL
