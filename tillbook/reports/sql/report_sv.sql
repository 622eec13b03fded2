WITH periods(period, first_day, last_day) AS (
    VALUES ('day', DATE '2025-03-15', DATE '2025-03-15'), ('mtd', DATE '2025-03-01', DATE '2025-03-15')
), receipts AS (
    SELECT period, s.config_name AS store, o.name,
           sum(coalesce(l.price_subtotal, 0)) AS sales, round(sum(coalesce(l.qty, 0)), 2) AS units
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id AND s.config_name IS NOT NULL
    JOIN periods ON (l.create_date - INTERVAL 5 HOUR)::DATE BETWEEN first_day AND last_day
    WHERE l.country = 'SV'
    GROUP BY ALL
), stores AS (
    SELECT period, store, sum(sales) AS sales, sum(units) AS units, count(name) AS invoices
    FROM receipts GROUP BY ALL
), report AS (
    SELECT period, 'store' AS row_kind, store,
           row_number() OVER (PARTITION BY period ORDER BY store) AS row_no, sales, units, invoices
    FROM stores
    UNION ALL
    SELECT period, 'total', 'Total', NULL, sum(sales), sum(trunc(units)::DECIMAL(18, 2)), sum(invoices)
    FROM stores GROUP BY period
)
SELECT period, row_kind, store, row_no::INT AS row_no, sales::DECIMAL(18, 2) AS sales,
       units::DECIMAL(18, 2) AS units, invoices::BIGINT AS invoices,
       coalesce((sales / nullif(invoices, 0))::DECIMAL(38, 9)::BIGINT, 0) AS ticket
FROM report
