WITH lines AS (
    SELECT *, row_number() OVER so_far AS line_no, (sum(qty) OVER so_far)::BIGINT AS balance
    FROM stock_movements
    WINDOW so_far AS (PARTITION BY location_id, product_id ORDER BY created_at NULLS FIRST, id)
), corrections AS (
    SELECT *, lag(id) OVER bin AS previous_id, lag(line_no, 1, 0) OVER bin AS previous_line
    FROM lines
    WHERE type = 'adjust'
    WINDOW bin AS (PARTITION BY location_id, product_id ORDER BY line_no)
)
SELECT c.id AS movement_id, c.location_id, c.product_id, c.qty AS adjustment_qty,
       c.balance - c.qty AS book_qty, c.balance AS counted_qty,
       c.previous_id AS previous_adjustment_id,
       count(m.id) AS movements_since, count(DISTINCT m.user_id) AS operators_since
FROM corrections c
LEFT JOIN lines m ON m.location_id = c.location_id AND m.product_id = c.product_id
                 AND m.line_no > c.previous_line AND m.line_no < c.line_no
WHERE c.qty NOT BETWEEN -9 AND 9
GROUP BY ALL
