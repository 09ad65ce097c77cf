WITH days AS (
    SELECT *, ship_date - lag(ship_date) OVER pair AS gap
    FROM shipping_days
    WHERE ship_date >= DATE '2025-03-01' AND qty_shipped > 0
    WINDOW pair AS (PARTITION BY warehouse_code, sku ORDER BY ship_date)
), series AS (
    SELECT warehouse_code, sku, count(*) AS demand_days,
           list(qty_shipped::DOUBLE ORDER BY ship_date) AS quantities,
           list(gap::DOUBLE ORDER BY ship_date) FILTER (gap IS NOT NULL) AS gaps
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT warehouse_code, sku, demand_days,
       list_reduce(quantities, lambda mean, x: 0.9 * mean + 0.1 * x) AS smoothed_qty,
       list_reduce(gaps, lambda mean, x: 0.9 * mean + 0.1 * x) AS smoothed_gap,
       smoothed_qty / smoothed_gap AS daily_rate
FROM series
