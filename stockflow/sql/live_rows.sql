-- The rows that the change topics leave in the four source tables.
SELECT *
FROM all_changes
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY __seq DESC) = 1
    AND __deleted IS DISTINCT FROM 'true'
