WITH sold AS (
    SELECT l.country, s.config_name AS store, date_trunc('month', l.create_date - INTERVAL 5 HOUR)::DATE AS month,
           l.product_id, p.categ_name AS category, sum(coalesce(l.price_subtotal, 0))::DECIMAL(18, 2) AS sales,
           sum(coalesce(l.qty, 0))::DECIMAL(18, 4) AS units
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id AND s.config_name IS NOT NULL
    JOIN product_product p ON p.id = l.product_id
    WHERE l.create_date IS NOT NULL
    GROUP BY ALL
)
SELECT country, store, month,
       row_number() OVER (PARTITION BY country, store, month ORDER BY sales DESC, units DESC, product_id)::INT
           AS sales_rank,
       product_id, category, sales, units
FROM sold
WHERE category IS NULL OR NOT (
    category IN ('Cupones', 'PROMOCION', 'CERTIFICADOS CLUB BI', 'TARJETAS DE REGALO',
                 'TARJETAS MERCADERO')
    OR regexp_matches(category, 'CR-Puntos|Cupones|PROMOCION|SERVICIOS / CERTIFICADOS CLUB BI|'
                 || 'Servicios gastos de operación|TARJETAS DE REGALO|TARJETAS MERCADERO')
    OR regexp_matches(category, '^BOLSA$|B-REGALO / SUMINISTROS|CUPON|GIFTCARDS|PROMOCIONES')
    OR category IN ('Cupones', 'PROMOCIONES', 'SERVICIOS / CERTIFICADOS CLUB BI',
                 'TARJETAS DE REGALO')
)
QUALIFY sales_rank <= 10
