SELECT reference_no, product_id,
       -sum(if(type = 'out', qty, 0))::BIGINT AS qty_sent,
       sum(if(type = 'in', qty, 0))::BIGINT AS qty_received,
       min(created_at) FILTER (type = 'out') AS sent_at,
       max(created_at) FILTER (type = 'in') AS received_at,
       CASE WHEN bool_and(type = 'in') THEN 'no_dispatch'
            WHEN bool_and(type = 'out') THEN 'in_transit'
            WHEN qty_received < qty_sent THEN 'short'
            WHEN qty_received > qty_sent THEN 'over'
            ELSE 'complete' END AS status
FROM stock_movements
WHERE type IN ('out', 'in') AND starts_with(reference_no, 'TR-')
GROUP BY reference_no, product_id
