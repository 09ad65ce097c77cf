WITH calendar AS (
    SELECT warehouse_code, sku, max(min_stock) AS min_stock,
           unnest(range(DATE '2025-04-01', DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS ship_date
    FROM shipping_days d
    WHERE d.ship_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
    GROUP BY warehouse_code, sku
)
SELECT warehouse_code, sku, avg(coalesce(qty_shipped, 0)) AS mean_daily,
       stddev_samp(coalesce(qty_shipped, 0)) AS stddev_daily,
       7 * mean_daily + 1.65 * stddev_daily * sqrt(7) AS suggested_min_stock,
       max(calendar.min_stock) AS min_stock
FROM calendar LEFT JOIN shipping_days USING (warehouse_code, sku, ship_date)
GROUP BY warehouse_code, sku
