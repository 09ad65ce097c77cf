SELECT * EXCLUDE (shortfall, severity) FROM graded_stock
