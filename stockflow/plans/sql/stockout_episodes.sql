WITH runs AS (
    SELECT warehouse_code, sku, min(line_no) AS first_line, max(line_no) AS last_line,
           min(balance) AS lowest_balance
    FROM (
        SELECT *, line_no - row_number() OVER pair AS run
        FROM card_lines
        WHERE balance <= 0
        WINDOW pair AS (PARTITION BY warehouse_code, sku ORDER BY line_no)
    )
    GROUP BY warehouse_code, sku, run
)
SELECT s.id AS start_id, r.warehouse_code, r.sku, s.created_at AS started_at, e.id AS end_id,
       e.created_at AS ended_at, lowest_balance,
       epoch_us(e.created_at) - epoch_us(s.created_at) AS duration_micros,
       coalesce(s.created_at::DATE = e.created_at::DATE, false) AS missed_by_nightly
FROM runs r
JOIN card_lines s
  ON s.warehouse_code = r.warehouse_code AND s.sku = r.sku AND s.line_no = first_line
LEFT JOIN card_lines e
  ON e.warehouse_code = r.warehouse_code AND e.sku = r.sku AND e.line_no = last_line + 1
