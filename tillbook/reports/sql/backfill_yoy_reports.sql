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
), lines AS (
    SELECT doc_date::DATE AS day, line.ocr_code AS centre, line.acct_code AS account,
           sign * round(coalesce(line.line_total, 0)::DECIMAL(28, 2) * (100 - coalesce(disc_prcnt, 0)) * 0.01, 2)
               AS sales,
           sign * coalesce(line.quantity, 0) AS units
    FROM (SELECT *, unnest(doc_lines) AS line, if(obj_type = '14', -1, 1) AS sign FROM ledger_document)
    WHERE country = 'CR' AND obj_type IN ('13', '14')
    UNION ALL
    SELECT ref_date::DATE, line.profit_code, line.account, coalesce(line.credit, 0) - coalesce(line.debit, 0), 0
    FROM (SELECT *, unnest(entry_lines) AS line FROM journal_entry)
    WHERE country = 'CR' AND trans_type = '30'
), store_days AS (
    SELECT day, sum(sales) AS sales, sum(units) AS units,
           if(centre IN ('BOD001', 'ECOM102', 'EXP102', 'Vta_May') OR coalesce(name, '') = '', 'CANAL MODERNO', name)
               AS store
    FROM lines
    LEFT JOIN (SELECT col0, min(col1) AS name FROM business_units WHERE country = 'CR' GROUP BY col0)
      ON col0 = centre
    WHERE account IN ('41209501', '41209504', '41209505', '41359501', '41750201', '41750301')
    GROUP BY ALL
), stores AS (
    SELECT run_date, period, store,
           sum(if(day >= start_date, sales, 0)) AS sales, sum(if(day < start_date, sales, 0)) AS sales_ly,
           sum(if(day >= start_date, units, 0)) AS units, sum(if(day < start_date, units, 0)) AS units_ly
    FROM store_days JOIN bounds ON day BETWEEN start_date AND end_date OR day BETWEEN prior_start AND prior_end
    GROUP BY ALL
)
SELECT run_date, period, store, sales::DECIMAL(18, 2) AS sales, sales_ly::DECIMAL(18, 2) AS sales_ly,
       units::DECIMAL(18, 4) AS units, units_ly::DECIMAL(18, 4) AS units_ly,
       if(sales_ly = 0, 100, (sales - sales_ly) * 100 / sales_ly)::DECIMAL(38, 9)::DECIMAL(18, 2) AS sales_growth,
       if(units_ly = 0, 100, (units - units_ly) * 100 / units_ly)::DECIMAL(38, 9)::DECIMAL(18, 2) AS units_growth
FROM stores
