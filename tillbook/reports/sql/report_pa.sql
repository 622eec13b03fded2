WITH periods(period, first_day) AS (VALUES ('day', 15), ('mtd', 1)), postings AS (
    SELECT trans_id, trans_type, created_by, ref_date::DATE AS day, line.*
    FROM (SELECT *, unnest(entry_lines) AS line FROM journal_entry)
    WHERE country = 'PA' AND line.account IN ('401001', '401009', '401010', '401011')
), document_lines AS (
    SELECT obj_type, doc_entry, line.*, if(obj_type = '14', -1, 1) AS sign,
           disc_sum / nullif(max(line.vis_order) OVER (PARTITION BY obj_type, doc_entry) + 1, 0) AS share
    FROM (SELECT *, unnest(doc_lines) AS line FROM ledger_document)
    WHERE country = 'PA' AND obj_type IN ('13', '14')
), lines AS (
    SELECT day, profit_code AS centre, (coalesce(credit, 0) - coalesce(debit, 0))::DECIMAL(28, 6) AS sales,
           0 AS units
    FROM postings WHERE trans_type = '30'
    UNION ALL
    SELECT day, centre, sign * (coalesce(line_total, 0) - coalesce(share, 0)::DECIMAL(38, 11)::DECIMAL(24, 6)),
           sign * coalesce(quantity, 0)
    FROM (SELECT trans_id, trans_type, created_by, day, account, min(profit_code) AS centre
          FROM postings GROUP BY ALL)
    JOIN document_lines ON obj_type = trans_type AND doc_entry = created_by AND acct_code = account
), stores AS (
    SELECT period, if(centre IN ('01', '02') OR name IS NULL, 'CANAL MODERNO', name) AS store,
           sum(sales) FILTER (year(day) = 2025) AS sales, sum(if(year(day) = 2024, sales, 0)) AS sales_ly,
           sum(units) FILTER (year(day) = 2025) AS units, sum(if(year(day) = 2024, units, 0)) AS units_ly
    FROM lines
    JOIN periods ON month(day) = 3 AND day(day) BETWEEN first_day AND 15
    LEFT JOIN (SELECT col2, min(col1) AS name FROM business_units WHERE country = 'PA' GROUP BY col2)
      ON col2 = centre
    WHERE year(day) IN (2024, 2025)
    GROUP BY ALL
)
SELECT period, store, if(store = 'CANAL MODERNO', 'channel', 'stores') AS section,
       row_number() OVER (PARTITION BY period, store = 'CANAL MODERNO' ORDER BY store)::INT AS row_no,
       coalesce(sales, 0)::DECIMAL(18, 2) AS sales, sales_ly::DECIMAL(18, 2) AS sales_ly,
       coalesce(units, 0)::DECIMAL(18, 4) AS units, units_ly::DECIMAL(18, 4) AS units_ly,
       if(sales_ly = 0, 100, (sales - sales_ly) * 100 / sales_ly)::DECIMAL(38, 9)::DECIMAL(18, 2) AS sales_growth,
       if(units_ly = 0, 100, (units - units_ly) * 100 / units_ly)::DECIMAL(38, 9)::DECIMAL(18, 2) AS units_growth
FROM stores
