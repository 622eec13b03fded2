WITH periods(period, is_current, first_day, last_day) AS (
    VALUES ('day', true, DATE '2025-03-15', DATE '2025-03-15'), ('mtd', true, DATE '2025-03-01', DATE '2025-03-15'),
           ('day', false, DATE '2024-03-15', DATE '2024-03-15'), ('mtd', false, DATE '2024-03-01', DATE '2024-03-15')
), table_rate AS (
    SELECT round(rate, 4) AS rate FROM fx_rate
    WHERE origin = 'table' AND currency_id = 2 AND rate_date <= DATE '2025-03-16'
    ORDER BY rate_date DESC LIMIT 1
), sellers AS (
    SELECT id, bussiness_units, if(contains(name_large, 'Canal Moderno'), 'Canal Moderno', name_large) AS label
    FROM res_users
), non_merchandise AS (
    SELECT id FROM product_product
    WHERE categ_name IN ('Cupones', 'PROMOCION', 'CERTIFICADOS CLUB BI', 'TARJETAS DE REGALO', 'TARJETAS MERCADERO')
), lines AS (
    SELECT period, is_current, u.label, l.price_subtotal AS sales,
           if(l.product_id IN (FROM non_merchandise), 0, l.qty) AS units
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id AND o.state = 'invoiced'
    JOIN periods ON (o.create_date - INTERVAL 5 HOUR)::DATE BETWEEN first_day AND last_day
    LEFT JOIN sellers u ON u.id = l.create_uid
    WHERE l.country = 'GT'
    UNION ALL
    SELECT period, is_current, u.bussiness_units,
           -- Whole-number division to sixteen places, which floating point cannot hold.
           round(sum((l.untaxed_amount_invoiced * 100)::HUGEINT * 100000000 * 100000000000000
                     // (nullif(if(l.x_studio_moneda = 'USD', l.currency_rate, 1), 0)::DECIMAL(28, 8) * 100000000)
                        ::HUGEINT)::DECIMAL(36, 0) * 0.0000000000000001, 2),
           sum(if(regexp_matches(p.categ_name, 'CR-Puntos|Cupones|PROMOCION|SERVICIOS / CERTIFICADOS CLUB BI|'
                                 || 'Servicios gastos de operación|TARJETAS DE REGALO|TARJETAS MERCADERO'),
                  0, l.qty_invoiced))
    FROM sale_order_line l
    JOIN product_product p ON p.id = l.product_id AND p.categ_name IS NOT NULL
    JOIN periods ON (l.date_order - INTERVAL 5 HOUR)::DATE BETWEEN first_day AND last_day
    LEFT JOIN sellers u ON u.id = l.order_uid
    WHERE l.state IN ('sale', 'done')
    GROUP BY period, is_current, l.order_uid, u.bussiness_units
), stores AS (
    SELECT period, upper(label) AS store, if(upper(label) = 'CANAL MODERNO', 'channel', 'stores') AS section,
           coalesce(sum(sales) FILTER (is_current), 0)::DECIMAL(28, 2) AS sales,
           coalesce(sum(sales) FILTER (NOT is_current), 0)::DECIMAL(28, 2) AS sales_ly,
           coalesce(sum(units) FILTER (is_current), 0) AS units,
           coalesce(sum(units) FILTER (NOT is_current), 0) AS units_ly
    FROM lines GROUP BY ALL
)
SELECT period, store, section,
       row_number() OVER (PARTITION BY period, section ORDER BY sales DESC, store)::INT AS row_no,
       sales::DECIMAL(18, 2) AS sales, sales_ly::DECIMAL(18, 2) AS sales_ly,
       units::DECIMAL(18, 2) AS units, units_ly::DECIMAL(18, 2) AS units_ly,
       (sales * (SELECT rate FROM table_rate))::DECIMAL(18, 2) AS sales_usd,
       (sales_ly * (SELECT rate FROM table_rate))::DECIMAL(18, 2) AS sales_usd_ly,
       if(sales_ly = 0, 100, if(sales = 0, 0, (sales - sales_ly) * 100 / sales_ly))::DECIMAL(38, 9)::DECIMAL(18, 2)
           AS sales_growth,
       if(units_ly = 0, 100, if(units = 0, 0, (units - units_ly) * 100 / units_ly))::DECIMAL(38, 9)::DECIMAL(18, 2)
           AS units_growth
FROM stores
