WITH periods(period, first_day, last_day) AS (
    VALUES ('day', DATE '2025-02-28', DATE '2025-02-28'), ('mtd', DATE '2025-02-01', DATE '2025-02-28')
), feed AS (
    SELECT max(if(json_type(quote) IN ('DOUBLE', 'UBIGINT', 'BIGINT'), TRY_CAST(quote AS DOUBLE), NULL)) AS rate
    FROM (SELECT *, TRY_CAST(payload AS JSON) -> '$.rates.BOB' AS quote FROM fx_rate)
    WHERE origin = 'feed' AND currency_id = 2 AND rate_date = DATE '2025-03-01' AND TRY_CAST(quote AS DOUBLE) > 0
), user_stores(user_id, store) AS (
    VALUES (2, 'SANTA CRUZ'), (12, 'SANTA CRUZ'), (9, 'COCHABAMBA'), (13, 'COCHABAMBA'),
           (6, 'LA PAZ'), (7, 'LA PAZ'), (20, 'VENTURA MALL')
), subtotals AS (
    SELECT period, u.id AS user_id, count(o.id) AS invoiced_lines,
           coalesce(sum(l.price_subtotal) FILTER (o.id IS NOT NULL), 0) AS sales,
           round(coalesce(sum(l.qty) FILTER (o.id IS NOT NULL), 0)) AS units, count(DISTINCT o.name) AS invoices
    FROM pos_order_line l
    JOIN res_users u ON u.id = l.create_uid
    LEFT JOIN pos_order o ON o.id = l.order_id AND o.state = 'invoiced'
    JOIN periods ON (l.create_date - INTERVAL 5 HOUR)::DATE BETWEEN first_day AND last_day
    WHERE l.country = 'BO'
    GROUP BY ALL
), stores AS (
    SELECT period, m.store, sum(abs(sales)) AS sales,
           round((sum(abs(sales)) / (SELECT rate FROM feed))::DECIMAL(38, 9), 2) AS sales_usd,
           sum(abs(units)) AS units, sum(invoices) AS invoices
    FROM subtotals s LEFT JOIN user_stores m ON m.user_id = s.user_id AND s.invoiced_lines > 0
    GROUP BY period, m.store
), report AS (
    SELECT period, 'store' AS row_kind, store, row_number() OVER (PARTITION BY period ORDER BY store) AS row_no,
           sales, sales_usd, units, invoices
    FROM stores
    UNION ALL
    SELECT period, 'total', 'Total', NULL, sum(sales), sum(sales_usd), sum(units), sum(invoices)
    FROM stores GROUP BY period
)
SELECT period, row_kind, store, row_no::INT AS row_no, sales::DECIMAL(18, 2) AS sales,
       sales_usd::DECIMAL(18, 2) AS sales_usd, units::BIGINT AS units, invoices::BIGINT AS invoices,
       (sales / nullif(invoices, 0))::DECIMAL(38, 9)::BIGINT AS ticket,
       (sales_usd / nullif(invoices, 0))::DECIMAL(38, 9)::BIGINT AS ticket_usd
FROM report
