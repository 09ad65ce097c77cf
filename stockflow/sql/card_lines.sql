-- Kept movements with their place and the running balance of their site and SKU.
SELECT *, row_number() OVER so_far AS line_no, (sum(qty) OVER so_far)::BIGINT AS balance
FROM kept_movements
WINDOW so_far AS (PARTITION BY warehouse_code, sku ORDER BY created_at NULLS FIRST, id)
