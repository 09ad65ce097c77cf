SELECT d.warehouse_code, d.sku, d.ship_date, d.qty_shipped, count(*)::INTEGER AS prior_days,
       sum(e.qty_shipped)::BIGINT AS prior_qty,
       d.qty_shipped * prior_days / prior_qty AS spike_ratio
FROM shipping_days d
JOIN shipping_days e ON e.warehouse_code = d.warehouse_code AND e.sku = d.sku
                    AND d.ship_date - e.ship_date BETWEEN 1 AND 28
WHERE d.qty_shipped > 0 AND e.qty_shipped > 0
GROUP BY d.warehouse_code, d.sku, d.ship_date, d.qty_shipped
HAVING prior_days >= 5 AND d.qty_shipped * prior_days >= 4 * prior_qty
