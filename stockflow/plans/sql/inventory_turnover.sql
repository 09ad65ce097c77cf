WITH clamped AS (
    SELECT *, epoch_us(greatest(created_at, TIMESTAMP '2025-04-01')) AS since
    FROM card_lines
    WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-07-01'
), spans AS (
    SELECT *, coalesce(lead(since) OVER pair, epoch_us(TIMESTAMP '2025-07-01')) - since AS micros
    FROM clamped
    WINDOW pair AS (PARTITION BY warehouse_code, sku ORDER BY line_no)
)
SELECT warehouse_code, sku,
       sum(greatest(balance, 0)::HUGEINT * micros) / (91 * 86400e6) AS avg_stock,
       sum(if(balance > 0, micros, 0)) / (91 * 86400e6) AS in_stock_share,
       -sum(if(type = 'out' AND created_at >= DATE '2025-04-01', qty, 0))::BIGINT AS qty_shipped,
       qty_shipped / nullif(avg_stock, 0) AS turnover
FROM spans
GROUP BY warehouse_code, sku
