SELECT *,
       CASE WHEN min_stock <= 0 OR on_hand > min_stock THEN NULL
            WHEN on_hand <= 0 THEN 'STOCKOUT'
            WHEN 2 * on_hand <= min_stock THEN 'CRITICAL'
            ELSE 'WARNING' END AS severity
FROM streamed_stock
