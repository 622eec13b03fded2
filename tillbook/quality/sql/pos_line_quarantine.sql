SELECT l.id, l.country, l.price_subtotal,
       concat_ws(',', if(l.create_date IS NULL, 'no_date', NULL),
                 if(l.qty IS NULL OR l.price_subtotal IS NULL, 'no_number', NULL),
                 if(o.id IS NULL, 'no_order', NULL), if(o.id IS NOT NULL AND s.config_name IS NULL, 'no_store', NULL),
                 if(p.id IS NULL, 'no_product', NULL), if(u.id IS NULL, 'no_user', NULL)) AS reasons,
       count(*) AS copies
FROM pos_order_line l
LEFT JOIN pos_order o ON o.id = l.order_id
LEFT JOIN pos_session s ON s.id = o.session_id
LEFT JOIN product_product p ON p.id = l.product_id
LEFT JOIN res_users u ON u.id = l.create_uid
WHERE reasons <> ''
GROUP BY ALL
