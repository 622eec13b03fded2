WITH revenue_accounts AS (
    SELECT 'CR' AS country,
           unnest(['41209501', '41209504', '41209505', '41359501', '41750201', '41750301']) AS account
    UNION ALL
    SELECT 'PA', unnest(['401001', '401009', '401010', '401011'])
), document_lines AS (
    SELECT d.country, obj_type, doc_entry, doc_date::DATE AS day, line.ocr_code AS centre,
           if(obj_type = '14', -1, 1) AS sign, coalesce(line.quantity, 0) AS quantity,
           coalesce(line.line_total, 0)::DECIMAL(28, 2) AS gross,
           round(gross * (100 - coalesce(disc_prcnt, 0)) * 0.01, 2) AS net
    FROM (SELECT *, unnest(doc_lines) AS line FROM ledger_document) d
    JOIN revenue_accounts a ON a.country = d.country AND a.account = line.acct_code
    WHERE obj_type IN ('13', '14')
), months AS (
    SELECT country, date_trunc('month', day)::DATE AS month, centre, sum(sign * net) AS sales,
           trunc(sum(sign * quantity)) AS units
    FROM document_lines WHERE day IS NOT NULL GROUP BY ALL
), reported AS (
    SELECT DISTINCT country, month FROM months
), centres AS (
    SELECT r.country, r.month, centre,
           if(centre IS NULL OR (r.country = 'CR' AND centre IN ('BOD001', 'ECOM102', 'EXP102', 'Vta_May'))
              OR (r.country = 'PA' AND centre IN ('01', '02')), 'channel', 'stores') AS section,
           sum(if(m.month = r.month, sales, 0)) AS sales, sum(if(m.month < r.month, sales, 0)) AS sales_ly,
           sum(if(m.month = r.month, units, 0)) AS units, sum(if(m.month < r.month, units, 0)) AS units_ly
    FROM reported r JOIN months m ON m.country = r.country AND m.month IN (r.month, r.month - INTERVAL 1 YEAR)
    GROUP BY ALL
), totals AS (
    SELECT s.country, s.month, s.section, count(c.section) AS centres,
           coalesce(sum(sales), 0)::DECIMAL(18, 2) AS sales, coalesce(sum(sales_ly), 0)::DECIMAL(18, 2) AS sales_ly,
           coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(units_ly), 0)::BIGINT AS units_ly,
           avg(round(if(sales_ly = 0, 100, (sales - sales_ly) * 100 / sales_ly)::DECIMAL(38, 9), 2)) AS mean_growth
    FROM (SELECT *, unnest(['stores', 'channel', 'all']) AS section FROM reported) s
    LEFT JOIN centres c ON c.country = s.country AND c.month = s.month AND s.section IN (c.section, 'all')
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_growth),
       ((sales - sales_ly) * 100 / if(sales_ly = 0, 1, sales_ly))::DECIMAL(38, 9)::DECIMAL(18, 2) AS sales_growth,
       ((units - units_ly) * 100 / if(units_ly = 0, 1, units_ly))::DECIMAL(38, 9)::DECIMAL(18, 2) AS units_growth,
       mean_growth::DECIMAL(38, 9)::DECIMAL(18, 2) AS mean_sales_growth
FROM totals
