SELECT *, CASE WHEN qty_shipped > 0 THEN (qty_lost - qty_found) / qty_shipped END AS shrink_rate
FROM (
    SELECT warehouse_code, date_trunc('month', created_at)::DATE AS month_start, unit,
           count(*) FILTER (type = 'adjust') AS adjustments,
           count(*) FILTER (type = 'adjust' AND qty NOT BETWEEN -9 AND 9) AS large_adjustments,
           -sum(if(type = 'adjust' AND qty < 0, qty, 0))::BIGINT AS qty_lost,
           sum(if(type = 'adjust' AND qty > 0, qty, 0))::BIGINT AS qty_found,
           -sum(if(type = 'out', qty, 0))::BIGINT AS qty_shipped
    FROM kept_movements
    WHERE type IN ('adjust', 'out') AND created_at IS NOT NULL
    GROUP BY ALL
)
