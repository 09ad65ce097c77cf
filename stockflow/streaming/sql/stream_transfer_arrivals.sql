SELECT d.__seq AS dispatch_seq, r.__seq AS receipt_seq, d.reference_no, d.product_id,
       d.created_at AS sent_at, r.created_at AS received_at, -d.qty::BIGINT AS qty_sent,
       r.qty::BIGINT AS qty_received
FROM new_movements d
LEFT JOIN new_movements r
  ON r.type = 'in' AND r.reference_no = d.reference_no AND r.product_id = d.product_id
 AND r.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 168 HOUR
WHERE d.type = 'out' AND d.created_at IS NOT NULL AND starts_with(d.reference_no, 'TR-')
