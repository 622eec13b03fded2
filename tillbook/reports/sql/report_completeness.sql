WITH countries(country, currency) AS (
    VALUES ('BO', NULL), ('CR', 'CRC'), ('GT', NULL), ('HN', 'HNL'), ('MX', 'MXN'), ('PA', NULL), ('PE', 'PEN'),
           ('SV', NULL), ('VE', 'VES')
), runs AS (
    SELECT *, unnest(generate_series(DATE '2024-01-02', DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS run_date
    FROM countries
), source_rows AS (
    SELECT country, (create_date - INTERVAL 5 HOUR)::DATE AS day
    FROM pos_order_line WHERE country IN ('BO', 'GT', 'HN', 'MX', 'SV')
    UNION ALL SELECT country, doc_date::DATE FROM ledger_document WHERE country IN ('CR', 'PA')
    UNION ALL SELECT 'PE', document_date FROM flat_invoice
    UNION ALL SELECT 'VE', f_fecha FROM branch_movement WHERE c_concepto = 'VEN'
), counts AS (
    SELECT r.country, r.currency, run_date, coalesce(sum(n) FILTER (day = run_date - 1), 0)::BIGINT AS day_rows,
           coalesce(sum(n), 0)::BIGINT AS mtd_rows
    FROM runs r
    LEFT JOIN (SELECT country, day, count(*) AS n FROM source_rows GROUP BY ALL) d
      ON d.country = r.country AND day BETWEEN date_trunc('month', run_date - 1) AND run_date - 1
    GROUP BY ALL
), checks AS (
    SELECT c.*, TRY_CAST(f.payload AS JSON) -> ('$.rates.' || c.currency) AS quote,
           CASE WHEN c.country IN ('PA', 'SV', 'BO') THEN true
                WHEN c.country = 'GT' THEN t.rate IS NOT NULL
                ELSE coalesce(json_type(quote) IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND TRY_CAST(quote AS DOUBLE) > 0,
                              false) END AS rate_ok
    FROM counts c
    LEFT JOIN fx_rate f ON f.origin = 'feed' AND f.currency_id = 2 AND f.rate_date = c.run_date
    ASOF LEFT JOIN (FROM fx_rate WHERE origin = 'table' AND currency_id = 2) t ON t.rate_date <= c.run_date
)
SELECT country, run_date, day_rows, mtd_rows, rate_ok,
       CASE WHEN mtd_rows = 0 THEN 'empty_mtd' WHEN day_rows = 0 THEN 'empty_day'
            WHEN NOT rate_ok THEN 'no_rate' ELSE 'ok' END AS status,
       day_rows = 0 AND country NOT IN ('PE', 'VE') AS blocks
FROM checks
