WITH periods(period, is_current, first_day, last_day) AS (
    VALUES ('day', true, DATE '2025-02-28', DATE '2025-02-28'), ('mtd', true, DATE '2025-02-01', DATE '2025-02-28'),
           ('day', false, DATE '2024-02-28', DATE '2024-02-28'), ('mtd', false, DATE '2024-02-01', DATE '2024-02-29')
), table_rate AS (
    SELECT round(rate, 4) AS rate FROM fx_rate
    WHERE origin = 'table' AND currency_id = 2 AND rate_date <= DATE '2025-03-01'
    ORDER BY rate_date DESC LIMIT 1
), sellers AS (
    SELECT id, bussiness_units, if(contains(name_large, 'Canal Moderno'), 'Canal Moderno', name_large) AS label
    FROM res_users
), lines AS (
    SELECT period, is_current, u.label, l.price_subtotal AS sales,
           l.qty AS units
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id AND o.state = 'invoiced'
    JOIN periods ON (o.create_date - INTERVAL 5 HOUR)::DATE BETWEEN first_day AND last_day
    LEFT JOIN sellers u ON u.id = l.create_uid
    WHERE l.country = 'GT'
    UNION ALL
    SELECT period, is_current, u.label, l.price_subtotal,
           l.qty_invoiced
    FROM sale_order_line l
    JOIN periods ON (l.create_date - INTERVAL 5 HOUR)::DATE BETWEEN first_day AND last_day
    LEFT JOIN sellers u ON u.id = l.create_uid
    WHERE l.invoice_status = 'invoiced'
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
