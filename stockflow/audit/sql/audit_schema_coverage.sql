WITH seen AS (
    SELECT topic, if(status = 'ok', schema_id, NULL) AS schema_id, count(*) AS messages
    FROM opened_frames
    GROUP BY 1, 2
), expected AS (
    SELECT 'depot.public.' || name AS topic,
           if(topic || '-value' IN (SELECT subject FROM schema_registry), 'OK', 'MISS')
               AS subject_status
    FROM unnest(['warehouses', 'locations', 'products', 'stock_movements']) AS captured(name)
)
SELECT topic, schema_id, coalesce(messages, 0) AS messages, subject IS NOT NULL AS id_found,
       subject AS registered_subject, subject_status
FROM seen FULL JOIN expected USING (topic) LEFT JOIN schema_registry USING (schema_id)
