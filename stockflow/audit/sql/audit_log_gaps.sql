WITH history AS (
    SELECT *, lag(states) OVER (PARTITION BY table_name, id ORDER BY lsn NULLS FIRST) AS old
    FROM (SELECT * FROM exported_rows UNION ALL BY NAME SELECT * FROM logged_changes) states
), steps AS (
    SELECT DISTINCT h.table_name, h.id, lsn, h.op,
           old.id IS NOT NULL AND old.op IS DISTINCT FROM 'd' AS existed,
           before.id IS NOT NULL AND CASE h.table_name
               WHEN 'warehouses' THEN
                   (before.code, before.name) IS DISTINCT FROM (old.code, old.name)
               WHEN 'locations' THEN
                   (before.warehouse_id, before.code, before.name)
                   IS DISTINCT FROM (old.warehouse_id, old.code, old.name)
               WHEN 'products' THEN
                   (before.sku, before.name, before.unit, before.barcode, before.min_stock)
                   IS DISTINCT FROM (old.sku, old.name, old.unit, old.barcode, old.min_stock)
           END AS differs
    FROM history h JOIN change_envelopes USING (lsn)
)
SELECT table_name, id, lsn, op,
       CASE WHEN op = 'c' AND existed THEN 'exists'
            WHEN op IN ('u', 'd') AND NOT existed THEN 'absent'
            WHEN op IN ('u', 'd') AND differs THEN 'unseen'
            ELSE 'ok' END AS status
FROM steps
