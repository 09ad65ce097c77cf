SELECT id AS movement_id, lag(id) OVER alike AS previous_id, product_id, location_id, qty,
       reference_no, epoch_us(created_at) - epoch_us(lag(created_at) OVER alike) AS gap_micros
FROM stock_movements
WHERE created_at IS NOT NULL AND reference_no <> ''
WINDOW alike AS (
    PARTITION BY product_id, location_id, type, qty, reference_no, user_id ORDER BY created_at, id
)
QUALIFY gap_micros <= 60000000
