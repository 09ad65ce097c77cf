SELECT *,
       orders_both * (SELECT count(DISTINCT reference_no) FROM order_lines) / (orders_a * orders_b)
           AS lift
FROM product_pairs
