WITH runs AS (
    SELECT run_date::DATE AS run_date, run_date::DATE - 1 AS end_date, unnest(['day', 'mtd']) AS period
    FROM generate_series(DATE '2024-01-02', DATE '2025-07-01', INTERVAL 1 DAY) dates(run_date)
), periods AS (
    SELECT *, if(period = 'day', end_date, date_trunc('month', end_date)::DATE) AS start_date FROM runs
), amounts AS (
    SELECT 'PE' AS country, document_date AS day, total_price AS amount FROM flat_invoice
    UNION ALL
    SELECT 'VE', f_fecha, total FROM branch_movement WHERE c_concepto = 'VEN'
), days AS (
    SELECT country, day, sum(amount) AS amount, count(*) AS row_count FROM amounts GROUP BY ALL
)
SELECT p.country, run_date, period,
       coalesce(sum(amount) FILTER (day <= end_date), 0)::DECIMAL(18, 2) AS sales,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS literal_sales,
       coalesce(sum(amount) FILTER (day > end_date), 0)::DECIMAL(18, 2) AS excess,
       coalesce(sum(row_count) FILTER (day > end_date), 0)::BIGINT AS extra_rows
FROM (SELECT *, unnest(['PE', 'VE']) AS country FROM periods) p
LEFT JOIN days d
  ON d.country = p.country AND day BETWEEN start_date AND if(period = 'day', run_date, last_day(end_date) + 1)
GROUP BY ALL
