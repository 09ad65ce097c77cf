SELECT date_trunc('hour', m.rowtime) AS window_start,
       date_trunc('hour', m.rowtime) + INTERVAL 1 HOUR AS window_end,
       site.code AS warehouse_code, product.sku,
       -sum(m.qty)::BIGINT AS qty_shipped, count(*) AS movement_count
FROM new_movements m
JOIN live_rows bin ON bin.table_name = 'locations' AND bin.id = m.location_id
JOIN live_rows site ON site.table_name = 'warehouses' AND site.id = bin.warehouse_id
JOIN live_rows product ON product.table_name = 'products' AND product.id = m.product_id
WHERE m.type = 'out'
GROUP BY ALL
