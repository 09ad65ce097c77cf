SELECT warehouse_code, status, count(*) AS pairs, count(DISTINCT sku) AS skus,
       sum(if(severity IS NULL, 0, shortfall))::BIGINT AS shortfall
FROM (
    SELECT *, coalesce(severity, if(min_stock <= 0, 'UNWATCHED', 'OK')) AS status FROM graded_stock
)
GROUP BY CUBE (warehouse_code, status)
HAVING count(*) > 0
