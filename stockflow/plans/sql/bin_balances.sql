WITH bins AS (
    SELECT location_id, product_id, warehouse_id, sum(qty)::BIGINT AS bin_qty,
           count(*) AS movement_count, max(m.created_at) AS last_movement_at
    FROM stock_movements m JOIN locations l ON l.id = m.location_id
    GROUP BY ALL
)
SELECT *, (sum(bin_qty) OVER (PARTITION BY warehouse_id, product_id))::BIGINT AS site_qty,
       bin_qty < 0 AND site_qty >= 0 AS hidden_negative
FROM bins
