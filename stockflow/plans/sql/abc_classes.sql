WITH shipped AS (
    SELECT warehouse_code, sku, -sum(qty)::BIGINT AS qty_shipped
    FROM kept_movements
    WHERE type = 'out'
    GROUP BY ALL
    HAVING sum(qty) < 0
), ranked AS (
    SELECT *, row_number() OVER so_far AS site_rank, sum(qty_shipped) OVER so_far AS through,
           sum(qty_shipped) OVER (PARTITION BY warehouse_code) AS site_qty
    FROM shipped
    WINDOW so_far AS (PARTITION BY warehouse_code ORDER BY qty_shipped DESC, sku)
)
SELECT warehouse_code, sku, qty_shipped, site_rank, through / site_qty AS cumulative_share,
       CASE WHEN 100 * (through - qty_shipped) < 80 * site_qty THEN 'A'
            WHEN 100 * (through - qty_shipped) < 95 * site_qty THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
