WITH runs AS (
    SELECT run_date::DATE AS run_date, run_date::DATE - 1 AS end_date, unnest(['day', 'mtd']) AS period
    FROM generate_series(DATE '2024-01-02', DATE '2025-07-01', INTERVAL 1 DAY) dates(run_date)
), periods AS (
    SELECT *, if(period = 'day', end_date, date_trunc('month', end_date)::DATE) AS start_date FROM runs
), lines AS (
    SELECT l.country, s.config_name AS store, (l.create_date - INTERVAL 5 HOUR)::DATE AS business_date, o.name,
           coalesce(l.price_subtotal, 0) AS amount, coalesce(l.qty, 0) AS qty, l.loaded_at
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id
    WHERE l.create_date IS NOT NULL AND s.config_name IS NOT NULL
), receipts AS (
    SELECT run_date, period, country, store, name, sum(amount) AS sales, round(sum(qty), 2) AS units
    FROM lines JOIN periods ON business_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT run_date, period, country, store,
       row_number() OVER (PARTITION BY run_date, period, country ORDER BY store)::INT AS row_no,
       sum(sales)::DECIMAL(18, 2) AS sales, sum(units)::DECIMAL(18, 2) AS units, count(name) AS invoices,
       coalesce((sum(sales) / nullif(count(name), 0))::DECIMAL(38, 9)::BIGINT, 0) AS ticket
FROM receipts
GROUP BY run_date, period, country, store
