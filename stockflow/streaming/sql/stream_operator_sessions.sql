WITH postings AS (
    SELECT *, created_at > lag(created_at) OVER in_order + INTERVAL 30 MINUTE AS follows_break
    FROM new_movements
    WHERE created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at)
), sessions AS (
    SELECT *,
           count(*) FILTER (follows_break) OVER (PARTITION BY user_id ORDER BY created_at) AS breaks
    FROM postings
)
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) AS movement_count, -sum(if(type = 'out', qty, 0))::BIGINT AS qty_shipped,
       count(*) FILTER (type = 'adjust') AS adjustments
FROM sessions
GROUP BY user_id, breaks
