SELECT l.id AS line_id, l.order_id, l.order_uid AS user_id, (l.date_order - INTERVAL 5 HOUR)::DATE AS business_date,
       upper(u.bussiness_units) AS store, if(store = 'CANAL MODERNO', 'channel', 'stores') AS section,
       p.categ_name AS category,
       -- Whole-number division to seven places, so that rounding to six is exact.
       if(l.x_studio_moneda = 'USD',
          ((coalesce(l.untaxed_amount_invoiced, 0) * 100)::HUGEINT * 10000000000000
           // nullif(l.currency_rate::DECIMAL(28, 8) * 100000000, 0)::HUGEINT)::DECIMAL(30, 0) * 0.0000001,
          coalesce(l.untaxed_amount_invoiced, 0))::DECIMAL(24, 6) AS amount,
       amount IS NULL AS unconverted,
       if(regexp_matches(category, 'CR-Puntos|Cupones|PROMOCION|SERVICIOS / CERTIFICADOS CLUB BI|'
                 || 'Servicios gastos de operación|TARJETAS DE REGALO|TARJETAS MERCADERO'),
          0, coalesce(l.qty_invoiced, 0)) AS units
FROM sale_order_line l
JOIN product_product p ON p.id = l.product_id AND p.categ_name IS NOT NULL
LEFT JOIN res_users u ON u.id = l.order_uid
WHERE l.state IN ('sale', 'done')
