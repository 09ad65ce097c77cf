-- The rows of the four exported tables.
SELECT 'warehouses' AS table_name, * FROM warehouses
UNION ALL BY NAME SELECT 'locations' AS table_name, * FROM locations
UNION ALL BY NAME SELECT 'products' AS table_name, * FROM products
UNION ALL BY NAME SELECT 'stock_movements' AS table_name, * FROM stock_movements
