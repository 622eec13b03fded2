SELECT l.id AS line_id, l.country, l.create_uid AS user_id, o.name AS doc, o.state, s.config_name AS store,
       p.categ_name AS category, if(l.country IN ('HN', 'GT'), o.create_date, l.create_date) AS event_ts,
       (event_ts - INTERVAL 5 HOUR)::DATE AS business_date,
       coalesce(l.price_subtotal, 0) AS amount, coalesce(l.qty, 0) AS units,
       if(CASE l.country
              WHEN 'GT' THEN category IN ('Cupones', 'PROMOCION', 'CERTIFICADOS CLUB BI', 'TARJETAS DE REGALO',
                 'TARJETAS MERCADERO')
              WHEN 'HN' THEN regexp_matches(category, '^BOLSA$|B-REGALO / SUMINISTROS|CUPON|GIFTCARDS|PROMOCIONES')
              WHEN 'MX' THEN category IN ('Cupones', 'PROMOCIONES', 'SERVICIOS / CERTIFICADOS CLUB BI',
                 'TARJETAS DE REGALO')
          END, 0, units) AS merchandise_units
FROM pos_order_line l
LEFT JOIN pos_order o ON o.id = l.order_id
LEFT JOIN pos_session s ON s.id = o.session_id
LEFT JOIN product_product p ON p.id = l.product_id
