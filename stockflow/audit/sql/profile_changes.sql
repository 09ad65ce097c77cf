SELECT table_name,
       CASE __op WHEN 'r' THEN 'snapshot' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update'
                 WHEN 'd' THEN 'delete' ELSE 'unknown' END AS operation,
       count(*) AS deliveries, count(DISTINCT __seq) AS changes, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT __seq) FILTER (__source_ts_ms IS NOT NULL) AS with_metadata,
       min(rowtime) AS first_rowtime, max(rowtime) AS last_rowtime
FROM all_changes
GROUP BY ALL
