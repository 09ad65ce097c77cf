-- The usable envelopes of the four source tables, flattened, each once.
SELECT DISTINCT source['table'] AS table_name, lsn, op, source['ts_ms'] AS ts_ms, image.*
FROM (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS image FROM change_envelopes)
WHERE source['schema'] = 'public'
  AND source['table'] IN ('warehouses', 'locations', 'products', 'stock_movements')
  AND op IN ('r', 'c', 'u', 'd')
  AND image.id IS NOT NULL
