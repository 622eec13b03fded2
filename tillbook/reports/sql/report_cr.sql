WITH periods(period, first_day) AS (VALUES ('day', 15), ('mtd', 1)), feed AS (
    SELECT max(if(json_type(quote) IN ('DOUBLE', 'UBIGINT', 'BIGINT'), TRY_CAST(quote AS DOUBLE), NULL)) AS rate
    FROM (SELECT *, TRY_CAST(payload AS JSON) -> '$.rates.CRC' AS quote FROM fx_rate)
    WHERE origin = 'feed' AND currency_id = 2 AND rate_date = DATE '2025-03-16' AND TRY_CAST(quote AS DOUBLE) > 0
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
    SELECT period, store, if(store = 'CANAL MODERNO', 'channel', 'stores') AS section,
           sum(if(year(day) = 2025, sales, 0)) AS sales, sum(if(year(day) = 2024, sales, 0)) AS sales_ly,
           sum(if(year(day) = 2025, units, 0)) AS units, sum(if(year(day) = 2024, units, 0)) AS units_ly
    FROM store_days JOIN periods ON month(day) = 3 AND day(day) BETWEEN first_day AND 15
    WHERE year(day) IN (2024, 2025)
    GROUP BY ALL
)
SELECT period, store, section, row_number() OVER (PARTITION BY period, section ORDER BY store)::INT AS row_no,
       sales::DECIMAL(18, 2) AS sales, sales_ly::DECIMAL(18, 2) AS sales_ly,
       units::DECIMAL(18, 4) AS units, units_ly::DECIMAL(18, 4) AS units_ly,
       (sales / (SELECT rate FROM feed))::DECIMAL(38, 9)::DECIMAL(18, 2) AS sales_usd,
       (sales_ly / (SELECT rate FROM feed))::DECIMAL(38, 9)::DECIMAL(18, 2) AS sales_usd_ly,
       if(sales_ly = 0, 100, (sales - sales_ly) * 100 / sales_ly)::DECIMAL(38, 9)::DECIMAL(18, 2) AS sales_growth,
       if(units_ly = 0, 100, (units - units_ly) * 100 / units_ly)::DECIMAL(38, 9)::DECIMAL(18, 2) AS units_growth
FROM stores
