WITH periods(period, first_day, last_day) AS (
    VALUES ('day', DATE '2025-03-15', DATE '2025-03-15'), ('mtd', DATE '2025-03-01', DATE '2025-03-15')
), subtotals AS (
    SELECT period, u.id, s.config_name, sum(coalesce(l.price_subtotal, 0)) AS sales,
           round(sum(coalesce(l.qty, 0))) AS units, count(DISTINCT o.name) AS invoices
    FROM pos_order_line l
    JOIN res_users u ON u.id = l.create_uid
    JOIN pos_order o ON o.id = l.order_id AND o.state = 'invoiced'
    JOIN pos_session s ON s.id = o.session_id AND s.config_name IS NOT NULL
    JOIN periods ON (l.create_date - INTERVAL 5 HOUR)::DATE BETWEEN first_day AND last_day
    WHERE l.country = 'BO'
    GROUP BY ALL
), stores AS (
    SELECT period, upper(config_name) AS store, sum(abs(sales)) AS sales,
           (sum(abs(sales)) / 11.30)::DECIMAL(38, 9) AS exact_usd, sum(abs(units)) AS units, sum(invoices) AS invoices
    FROM subtotals GROUP BY ALL
), report AS (
    SELECT period, 'store' AS row_kind, store, row_number() OVER (PARTITION BY period ORDER BY store) AS row_no,
           sales, exact_usd, units, invoices
    FROM stores
    UNION ALL
    SELECT period, 'total', 'Total', NULL, sum(sales), sum(round(exact_usd, 2)), sum(units), sum(invoices)
    FROM stores GROUP BY period
)
SELECT period, row_kind, store, row_no::INT AS row_no, sales::DECIMAL(18, 2) AS sales,
       exact_usd::DECIMAL(18, 2) AS sales_usd, units::BIGINT AS units, invoices::BIGINT AS invoices,
       (sales / nullif(invoices, 0))::DECIMAL(38, 9)::BIGINT AS ticket,
       (exact_usd / nullif(invoices, 0))::DECIMAL(38, 9)::BIGINT AS ticket_usd
FROM report
