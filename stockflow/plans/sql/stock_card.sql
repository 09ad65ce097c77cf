SELECT id AS movement_id, warehouse_code, sku, line_no, created_at, qty, balance FROM card_lines
