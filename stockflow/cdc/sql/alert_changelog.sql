WITH moves AS (
    SELECT warehouse_id, product_id, __seq AS seq, 'movement' AS cause, qty
    FROM new_movements m JOIN locations l ON l.id = m.location_id
), happenings AS (
    SELECT * FROM moves
    UNION ALL BY NAME
    SELECT DISTINCT warehouse_id, product_id, __seq AS seq, 'product' AS cause,
           if(__deleted = 'true', 0, min_stock) AS point
    FROM product_changes p JOIN moves ON product_id = p.id
), replay AS (
    SELECT warehouse_id, product_id, seq, cause,
           coalesce(sum(qty) OVER so_far, 0)::BIGINT AS on_hand,
           coalesce(last_value(point IGNORE NULLS) OVER so_far, 0) AS min_stock,
           count(qty) OVER so_far > 0 AND min_stock > 0 AND on_hand <= min_stock AS low
    FROM happenings
    WINDOW so_far AS (PARTITION BY warehouse_id, product_id ORDER BY seq, cause DESC)
), alerts AS (
    SELECT *, CASE WHEN low THEN [on_hand, min_stock] END AS alert FROM replay
)
SELECT warehouse_id, product_id, seq, cause, if(low, 'upsert', 'tombstone') AS action, on_hand,
       min_stock,
       CASE WHEN NOT low THEN NULL
            WHEN on_hand <= 0 THEN 'STOCKOUT'
            WHEN 2 * on_hand <= min_stock THEN 'CRITICAL'
            ELSE 'WARNING' END AS severity
FROM alerts
QUALIFY alert IS DISTINCT FROM
        lag(alert) OVER (PARTITION BY warehouse_id, product_id ORDER BY seq, cause DESC)
