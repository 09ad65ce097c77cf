SELECT warehouse_code, sku, shortfall, severity,
       if(severity = 'WARNING', 'digest', 'pager') AS channel
FROM graded_stock
WHERE severity IS NOT NULL
