WITH steps AS (
    SELECT *, lead(__seq) OVER (PARTITION BY id ORDER BY __seq) AS next_seq
    FROM (SELECT DISTINCT * FROM movement_changes)
    QUALIFY __deleted IS DISTINCT FROM 'true'
)
SELECT __seq AS seq, 'add' AS kind, id AS movement_id, product_id, location_id,
       qty::BIGINT AS qty_delta
FROM steps
UNION ALL
SELECT next_seq, 'retract', id, product_id, location_id, -qty::BIGINT
FROM steps
WHERE next_seq IS NOT NULL
