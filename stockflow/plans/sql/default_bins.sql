SELECT w.id AS warehouse_id, w.code || '-A-01' AS bin_code, min(l.id) AS location_id,
       CASE WHEN count(l.id) > 0 THEN 'exists'
            WHEN length(bin_code) > 20 THEN 'too_long'
            ELSE 'create' END AS action
FROM warehouses w LEFT JOIN locations l ON l.warehouse_id = w.id AND l.code = w.code || '-A-01'
GROUP BY w.id, w.code
