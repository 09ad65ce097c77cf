WITH queues AS (
    SELECT sku, warehouse_code, shortfall > 0 AS is_need,
           sum(abs(shortfall)) OVER queue AS high, high - abs(shortfall) AS low
    FROM graded_stock
    WHERE min_stock > 0 AND shortfall <> 0
    WINDOW queue AS (PARTITION BY sku, shortfall > 0 ORDER BY abs(shortfall) DESC, warehouse_code)
)
SELECT sku, giver.warehouse_code AS from_warehouse, taker.warehouse_code AS to_warehouse,
       (least(giver.high, taker.high) - greatest(giver.low, taker.low))::BIGINT AS qty
FROM queues giver JOIN queues taker USING (sku)
WHERE taker.is_need AND NOT giver.is_need AND qty > 0
