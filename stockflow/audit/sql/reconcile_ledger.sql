WITH compared AS (
    SELECT id, r.qty AS replica_qty, l.qty AS ledger_qty,
           if(r.id IS NULL, 'missing', if(l.id IS NULL, 'extra', 'different')) AS status,
           concat_ws(',',
               if(r.product_id IS DISTINCT FROM l.product_id, 'product_id', NULL),
               if(r.location_id IS DISTINCT FROM l.location_id, 'location_id', NULL),
               if(r.type IS DISTINCT FROM l.type, 'type', NULL),
               if(r.qty IS DISTINCT FROM l.qty, 'qty', NULL),
               if(r.reference_no IS DISTINCT FROM l.reference_no, 'reference_no', NULL),
               if(r.note IS DISTINCT FROM l.note, 'note', NULL),
               if(r.user_id IS DISTINCT FROM l.user_id, 'user_id', NULL),
               if(r.created_at IS DISTINCT FROM l.created_at, 'created_at', NULL),
               if(r.updated_at IS DISTINCT FROM l.updated_at, 'updated_at', NULL)) AS differing
    FROM (SELECT * FROM live_rows WHERE table_name = 'stock_movements') r
    FULL JOIN stock_movements l USING (id)
)
SELECT id, status, if(status = 'different', differing, NULL) AS fields, replica_qty, ledger_qty
FROM compared
WHERE differing <> ''
