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
), amounts(country, day, amount) AS (
    SELECT l.country, (l.create_date - INTERVAL 5 HOUR)::DATE, l.price_subtotal
    FROM pos_order_line l JOIN pos_order o ON o.id = l.order_id AND o.state = 'invoiced'
    UNION ALL SELECT country, day, sign * net FROM document_lines
    UNION ALL SELECT 'PE', document_date, total_price FROM flat_invoice
    UNION ALL SELECT 'VE', f_fecha, total FROM branch_movement WHERE c_concepto = 'VEN'
), rates AS (
    SELECT left(currency, 2) AS country, rate_date, TRY_CAST(payload AS JSON) -> ('$.rates.' || currency) AS quote,
           TRY_CAST(quote AS DOUBLE) AS rate
    FROM (SELECT *, unnest(['CRC', 'GTQ', 'HNL', 'MXN', 'PEN', 'VES']) AS currency FROM fx_rate) f
    WHERE origin = 'feed' AND currency_id = 2
      AND json_type(quote) IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND TRY_CAST(quote AS DOUBLE) > 0
), days AS (
    SELECT d.*, CASE d.country WHEN 'PA' THEN 1 WHEN 'SV' THEN 1 WHEN 'BO' THEN 11.30 ELSE r.rate END AS rate
    FROM (SELECT country, day, sum(coalesce(amount, 0)) AS sales FROM amounts WHERE day IS NOT NULL GROUP BY ALL) d
    ASOF LEFT JOIN rates r ON r.country = d.country AND r.rate_date <= d.day
), months AS (
    SELECT country, date_trunc('month', day)::DATE AS month, sum(sales)::DECIMAL(18, 2) AS sales,
           coalesce(sum(round((sales / rate)::DECIMAL(38, 9), 2)), 0)::DECIMAL(18, 2) AS sales_usd,
           count(*) - count(rate) AS unrated_days
    FROM days GROUP BY ALL
)
SELECT *, (sales_usd * 100 / nullif(sum(sales_usd) OVER (PARTITION BY month), 0))::DECIMAL(38, 9)::DECIMAL(18, 2)
              AS share
FROM months
