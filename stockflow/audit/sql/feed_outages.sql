WITH silences AS (
    SELECT lag(rowtime) OVER (ORDER BY rowtime) AS silent_from, rowtime AS resumed_at
    FROM movement_changes
    QUALIFY rowtime > silent_from + INTERVAL 1 HOUR
)
SELECT silent_from, resumed_at, count(DISTINCT __seq) AS backlog,
       if(backlog > 0, 'outage', 'quiet') AS kind
FROM silences
LEFT JOIN movement_changes ON epoch_ms(__source_ts_ms) > silent_from
                          AND epoch_ms(__source_ts_ms) < resumed_at - INTERVAL 1 MINUTE
GROUP BY silent_from, resumed_at
