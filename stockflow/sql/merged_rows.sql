-- The four exported tables after the change log has been applied to them.
SELECT *
FROM (SELECT * FROM exported_rows UNION ALL BY NAME SELECT * FROM logged_changes)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY lsn DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'd'
