SELECT line_id, plan_id, product_id, location_id, qty, status FROM resolved_lines
