WITH periods(period, first_day, last_day) AS (
    VALUES ('day', DATE '2025-03-15', DATE '2025-03-15'), ('mtd', DATE '2025-03-01', DATE '2025-03-15')
), feed AS (
    SELECT max(if(json_type(quote) IN ('DOUBLE', 'UBIGINT', 'BIGINT'), TRY_CAST(quote AS DOUBLE), NULL)) AS rate
    FROM (SELECT *, TRY_CAST(payload AS JSON) -> '$.rates.MXN' AS quote FROM fx_rate)
    WHERE origin = 'feed' AND currency_id = 2 AND rate_date = DATE '2025-03-16' AND TRY_CAST(quote AS DOUBLE) > 0
), receipts AS (
    SELECT period, s.config_name AS store, o.name, sum(coalesce(l.price_subtotal, 0)) AS sales,
           round(sum(CASE
               WHEN p.categ_name IN ('Cupones', 'PROMOCIONES', 'SERVICIOS / CERTIFICADOS CLUB BI',
                                     'TARJETAS DE REGALO') THEN 0
               ELSE coalesce(l.qty, 0) END), 2) AS units
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id AND s.config_name IS NOT NULL
    JOIN product_product p ON p.id = l.product_id AND p.categ_name IS NOT NULL
    JOIN periods ON (l.create_date - INTERVAL 5 HOUR)::DATE BETWEEN first_day AND last_day
    WHERE l.country = 'MX'
    GROUP BY ALL
), stores AS (
    SELECT period, store, sum(sales) AS sales,
           round((sum(sales) / (SELECT rate FROM feed))::DECIMAL(38, 9), 2) AS sales_usd,
           round(sum(units)) AS units, count(name) AS invoices
    FROM receipts GROUP BY period, store
), report AS (
    SELECT period, 'store' AS row_kind, store, row_number() OVER (PARTITION BY period ORDER BY store) AS row_no,
           sales, sales_usd, units, invoices, greatest(invoices, 1) AS divisor
    FROM stores
    UNION ALL
    SELECT period, 'total', 'Total', NULL, sum(sales), sum(sales_usd), sum(units), sum(invoices), sum(invoices)
    FROM stores GROUP BY period
)
SELECT period, row_kind, store, row_no::INT AS row_no, sales::DECIMAL(18, 2) AS sales,
       sales_usd::DECIMAL(18, 2) AS sales_usd, units::BIGINT AS units, invoices::BIGINT AS invoices,
       if(divisor = 0, 0, sales / divisor)::DECIMAL(38, 9)::BIGINT AS ticket,
       if(divisor = 0, sales_usd * 0, sales_usd / divisor)::DECIMAL(38, 9)::BIGINT AS ticket_usd
FROM report
