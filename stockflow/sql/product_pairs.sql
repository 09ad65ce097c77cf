-- Products that share three customer orders or more.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM order_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b
FROM counted a
JOIN counted b ON a.reference_no = b.reference_no AND a.product_id < b.product_id
GROUP BY ALL
HAVING count(*) >= 3
