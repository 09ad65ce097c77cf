WITH states AS (
    SELECT DISTINCT *,
           CASE WHEN __deleted IS DISTINCT FROM 'true'
                THEN [sku, name, unit, barcode, min_stock::VARCHAR] END AS state
    FROM product_changes
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY __seq)
), spans AS (
    SELECT *, lead(rowtime) OVER (PARTITION BY id ORDER BY __seq) AS valid_to FROM turns
)
SELECT id AS product_id,
       (row_number() OVER (PARTITION BY id ORDER BY __seq))::INTEGER AS version_no,
       sku, name, unit, barcode, min_stock, rowtime AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM spans
WHERE state IS NOT NULL
