SELECT __seq AS seq, id AS movement_id, user_id,
       epoch_us(rowtime) - epoch_us(created_at) AS late_micros,
       CASE WHEN __source_ts_ms IS NULL THEN 'unknown'
            WHEN epoch_ms(__source_ts_ms) > created_at + INTERVAL 10 MINUTE THEN 'backdated'
            ELSE 'feed' END AS cause
FROM new_movements
WHERE __op = 'c' AND rowtime > created_at + INTERVAL 10 MINUTE
