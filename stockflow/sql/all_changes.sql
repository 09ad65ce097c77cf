-- Every delivered change of the four source tables.
SELECT 'warehouses' AS table_name, * FROM warehouse_changes
UNION ALL BY NAME SELECT 'locations' AS table_name, * FROM location_changes
UNION ALL BY NAME SELECT 'products' AS table_name, * FROM product_changes
UNION ALL BY NAME SELECT 'stock_movements' AS table_name, * FROM movement_changes
