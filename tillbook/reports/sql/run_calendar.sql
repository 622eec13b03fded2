WITH runs AS (
    SELECT run_date::DATE AS run_date, run_date::DATE - 1 AS end_date, unnest(['day', 'mtd']) AS period
    FROM generate_series(DATE '2024-01-02', DATE '2025-07-01', INTERVAL 1 DAY) dates(run_date)
), periods AS (
    SELECT *, if(period = 'day', end_date, date_trunc('month', end_date)::DATE) AS start_date FROM runs
), bounds AS (
    SELECT *, (start_date - INTERVAL 1 YEAR)::DATE AS prior_start,
           if(period = 'mtd' AND day(run_date) = 1, last_day(end_date - INTERVAL 1 YEAR),
              (end_date - INTERVAL 1 YEAR)::DATE) AS prior_end
    FROM periods
), order_days AS (
    SELECT (create_date - INTERVAL 5 HOUR)::DATE AS day, count(*) AS orders FROM pos_order GROUP BY ALL
), due AS (
    SELECT *, unnest(['daily', if(isodow(run_date) IN (5, 7), 'fri_sun', NULL),
                      if(isodow(run_date) = 1, 'monday', NULL), if(day(run_date) = 1, 'monthly', NULL)]) AS cadence
    FROM bounds
)
SELECT run_date, cadence, period, start_date, end_date, prior_start, prior_end,
       if(period = 'day', 'INFORME FECHA A FECHA ', 'INFORME ACUMULADO DEL 1 AL ') || day(end_date) || ' DE '
           || ['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO', 'SEPTIEMBRE', 'OCTUBRE',
               'NOVIEMBRE', 'DICIEMBRE'][month(end_date)] AS title,
       (SELECT coalesce(sum(orders), 0) FROM order_days WHERE day BETWEEN start_date AND end_date)::BIGINT AS orders,
       (SELECT coalesce(sum(orders), 0) FROM order_days WHERE day BETWEEN prior_start AND prior_end)::BIGINT
           AS orders_ly
FROM due
WHERE cadence IS NOT NULL
