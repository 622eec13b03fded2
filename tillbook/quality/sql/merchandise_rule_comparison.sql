WITH categories AS (
    SELECT l.country, date_trunc('month', l.create_date - INTERVAL 5 HOUR)::DATE AS month, p.categ_name AS category,
           count(*) AS line_count, sum(coalesce(l.price_subtotal, 0))::DECIMAL(18, 2) AS sales,
           sum(coalesce(l.qty, 0))::DECIMAL(18, 4) AS units
    FROM pos_order_line l LEFT JOIN product_product p ON p.id = l.product_id
    GROUP BY ALL
), listed AS (
    SELECT *,
           category IN ('Cupones', 'PROMOCION', 'CERTIFICADOS CLUB BI', 'TARJETAS DE REGALO',
                 'TARJETAS MERCADERO') AS gt_pos,
           regexp_matches(category, 'CR-Puntos|Cupones|PROMOCION|SERVICIOS / CERTIFICADOS CLUB BI|'
                 || 'Servicios gastos de operación|TARJETAS DE REGALO|TARJETAS MERCADERO') AS gt_orders,
           regexp_matches(category, '^BOLSA$|B-REGALO / SUMINISTROS|CUPON|GIFTCARDS|PROMOCIONES') AS hn,
           category IN ('Cupones', 'PROMOCIONES', 'SERVICIOS / CERTIFICADOS CLUB BI',
                 'TARJETAS DE REGALO') AS mx
    FROM categories
)
SELECT country, month, category, line_count, sales, units,
       if(gt_pos, 0, units) AS units_gt_pos, if(gt_orders, 0, units) AS units_gt_orders,
       if(hn, 0, units) AS units_hn, if(mx, 0, units) AS units_mx,
       coalesce(gt_pos::INT + gt_orders::INT + hn::INT + mx::INT BETWEEN 1 AND 3, false) AS disputed
FROM listed
