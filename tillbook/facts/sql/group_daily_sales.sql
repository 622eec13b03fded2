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
), lines AS (
    SELECT l.country, 'pos' AS model, s.config_name AS store_key,
           (if(l.country IN ('HN', 'GT'), o.create_date, l.create_date) - INTERVAL 5 HOUR)::DATE AS business_date,
           l.price_subtotal AS amount, l.qty, o.name AS doc
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    LEFT JOIN pos_session s ON s.id = o.session_id
    WHERE o.state = 'invoiced' OR l.country IN ('MX', 'SV')
    UNION ALL
    SELECT country, 'ledger', centre, day, sign * net, sign * quantity, obj_type || ' ' || doc_entry
    FROM document_lines
    UNION ALL
    SELECT 'PE', 'flat', store_name, document_date, total_price, total_quantity, number FROM flat_invoice
    UNION ALL
    SELECT 'VE', 'log', c_localidad, f_fecha, total, cantidad, id::VARCHAR
    FROM branch_movement WHERE c_concepto = 'VEN'
)
SELECT country, model, store_key, business_date, sum(coalesce(amount, 0))::DECIMAL(18, 2) AS sales,
       sum(coalesce(qty, 0))::DECIMAL(18, 4) AS units, count(*) AS line_count, count(DISTINCT doc) AS doc_count
FROM lines
WHERE business_date IS NOT NULL
GROUP BY ALL
