SELECT l.id AS line_id, l.country, l.order_id, l.price_subtotal, o.id IS NOT NULL AS matched, o.name AS doc, o.state,
       if(matched, greatest(epoch_us(o.loaded_at) - epoch_us(l.loaded_at), 0) // 1000000, NULL) AS wait_seconds
FROM pos_order_line l
LEFT JOIN pos_order o
  ON o.id = l.order_id AND o.loaded_at BETWEEN l.loaded_at - INTERVAL 8 HOUR AND l.loaded_at + INTERVAL 8 HOUR
