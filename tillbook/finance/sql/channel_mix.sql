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
), names AS (
    SELECT country, if(country = 'PA', col2, col0) AS centre, min(col1) AS name FROM business_units GROUP BY ALL
), lines AS (
    SELECT country, day, sign * net AS amount,
           CASE WHEN country = 'CR' AND centre IN ('BOD001', 'ECOM102', 'EXP102', 'Vta_May') THEN 'channel'
                WHEN country = 'PA' AND centre IN ('01', '02') THEN 'channel'
                WHEN name IS NULL OR (country = 'CR' AND name = '') THEN 'unnamed' ELSE 'store' END AS route
    FROM document_lines LEFT JOIN names USING (country, centre)
    UNION ALL
    SELECT 'GT', (o.create_date - INTERVAL 5 HOUR)::DATE, coalesce(l.price_subtotal, 0),
           CASE WHEN contains(name_large, 'Canal Moderno') OR upper(name_large) = 'CANAL MODERNO' THEN 'channel'
                WHEN name_large IS NULL THEN 'unnamed' ELSE 'store' END
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id AND o.state = 'invoiced'
    LEFT JOIN res_users u ON u.id = l.create_uid
    WHERE l.country = 'GT'
), mix AS (
    SELECT country, date_trunc('month', day)::DATE AS month, route, count(*) AS line_count,
           sum(amount)::DECIMAL(18, 2) AS sales
    FROM lines WHERE day IS NOT NULL GROUP BY ALL
)
SELECT *, (sales * 100 / nullif(sum(sales) OVER (PARTITION BY country, month), 0))::DECIMAL(38, 9)::DECIMAL(18, 2)
              AS share
FROM mix
