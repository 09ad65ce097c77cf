-- Each product once per customer order.
SELECT DISTINCT reference_no, product_id
FROM stock_movements
WHERE type = 'out' AND starts_with(reference_no, 'SO-')
