SELECT DISTINCT ON (id) id, country, order_id, product_id, create_uid, create_date, qty, price_subtotal, loaded_at,
       (create_date - INTERVAL 5 HOUR)::DATE AS business_date
FROM pos_order_line
