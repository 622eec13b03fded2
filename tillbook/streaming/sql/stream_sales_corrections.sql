WITH lines AS (
    SELECT l.country, s.config_name AS store, o.name, (l.create_date - INTERVAL 5 HOUR)::DATE AS day,
           coalesce(price_subtotal, 0) AS sales, coalesce(qty, 0) AS units,
           (l.loaded_at - INTERVAL 13 HOUR - INTERVAL 1 MICROSECOND)::DATE + 1 AS own_run,
           (greatest(l.loaded_at, o.loaded_at) - INTERVAL 13 HOUR - INTERVAL 1 MICROSECOND)::DATE + 1 AS entered
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id AND s.config_name IS NOT NULL
    WHERE l.create_date IS NOT NULL
), periods AS (
    SELECT *, 'day' AS period, day AS start_date FROM lines
    UNION ALL SELECT *, 'month', date_trunc('month', day)::DATE FROM lines
), versions AS (
    SELECT DISTINCT country, store, period, start_date, entered AS run_date FROM periods
)
SELECT country, store, period, start_date, run_date, count(*) AS line_count, sum(sales)::DECIMAL(18, 2) AS sales,
       sum(units)::DECIMAL(18, 4) AS units, count(DISTINCT name) AS invoices,
       count(*) FILTER (own_run < entered) AS waited_lines,
       lead(run_date) OVER (PARTITION BY country, store, period, start_date ORDER BY run_date) AS replaced_on
FROM versions JOIN periods USING (country, store, period, start_date)
WHERE entered <= run_date
GROUP BY country, store, period, start_date, run_date
