WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM product_pairs
    WHERE 10 * orders_both >= orders_a + orders_b - orders_both
), reach(product_id, relative) AS (
    SELECT product_id, product_id FROM order_lines
    UNION
    SELECT product_id, there FROM reach JOIN links ON here = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL
