WITH pairs AS (
    SELECT warehouse_code, sku, sum(qty)::BIGINT AS on_hand,
           max(created_at) FILTER (type = 'out') AS last_shipped_at,
           bool_or(NOT is_recent) AS is_old, bool_or(is_recent AND type = 'out') AS is_shipping
    FROM (
        SELECT *, coalesce(created_at >= DATE '2025-07-01' - 60, false) AS is_recent
        FROM kept_movements
        WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-07-01'
    )
    GROUP BY ALL
)
SELECT warehouse_code, sku, on_hand, last_shipped_at,
       (SELECT count(*) FROM pairs o WHERE o.sku = p.sku AND o.is_shipping) AS sites_shipping
FROM pairs p
WHERE on_hand > 0 AND is_old AND NOT is_shipping
