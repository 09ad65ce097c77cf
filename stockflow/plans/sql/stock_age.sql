WITH layers AS (
    SELECT *, sum(qty) OVER (PARTITION BY warehouse_code, sku ORDER BY line_no DESC) - qty AS later
    FROM card_lines
    WHERE qty > 0
)
SELECT id AS movement_id, warehouse_code, sku, created_at AS received_at, qty AS received_qty,
       least(qty, on_hand - later)::BIGINT AS remaining_qty,
       (DATE '2025-07-01' - created_at::DATE)::INTEGER AS age_days
FROM layers JOIN graded_stock USING (warehouse_code, sku)
WHERE on_hand > later
