SELECT warehouse_code, sku,
       CASE WHEN s.on_hand IS NULL THEN 'missing'
            WHEN b.on_hand IS NULL THEN 'extra'
            ELSE 'different' END AS status,
       s.on_hand AS streamed_on_hand, b.on_hand AS batch_on_hand,
       s.min_stock AS streamed_min_stock, b.min_stock AS batch_min_stock
FROM streamed_stock s FULL JOIN graded_stock b USING (warehouse_code, sku)
WHERE s.on_hand IS DISTINCT FROM b.on_hand OR s.min_stock IS DISTINCT FROM b.min_stock
