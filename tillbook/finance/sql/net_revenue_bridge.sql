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
), manual_lines AS (
    SELECT j.country, ref_date::DATE AS day, line.profit_code AS centre,
           coalesce(line.credit, 0) - coalesce(line.debit, 0) AS net
    FROM (SELECT *, unnest(entry_lines) AS line FROM journal_entry) j
    JOIN revenue_accounts a ON a.country = j.country AND a.account = line.account
    WHERE trans_type = '30'
), parts AS (
    SELECT country, centre, date_trunc('month', day)::DATE AS month,
           sum(if(obj_type = '13', gross, 0))::DECIMAL(18, 2) AS gross,
           sum(if(obj_type = '13', gross - net, 0))::DECIMAL(18, 2) AS discounts,
           sum(if(obj_type = '14', net, 0))::DECIMAL(18, 2) AS credit_notes,
           sum(if(obj_type IS NULL, net, 0))::DECIMAL(18, 2) AS manual
    FROM (FROM document_lines UNION ALL BY NAME FROM manual_lines)
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *, (gross - discounts - credit_notes + manual)::DECIMAL(18, 2) AS net_revenue,
       (credit_notes * 100 / nullif(gross - discounts, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS return_rate
FROM parts
