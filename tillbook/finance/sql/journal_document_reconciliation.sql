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
), documents AS (
    SELECT country, obj_type, doc_entry, doc_date::DATE AS day, coalesce(sum(sign * net), 0) AS net
    FROM ledger_document LEFT JOIN document_lines USING (country, obj_type, doc_entry)
    GROUP BY ALL
), posted AS (
    SELECT trans_id, sum(coalesce(line.credit, 0) - coalesce(line.debit, 0)) AS net
    FROM (SELECT *, unnest(entry_lines) AS line FROM journal_entry) j
    JOIN revenue_accounts a ON a.country = j.country AND a.account = line.account
    GROUP BY ALL
), journal AS (
    SELECT country, trans_type AS obj_type, created_by AS doc_entry, count(*) AS entries,
           min(ref_date)::DATE AS day, coalesce(sum(net), 0) AS net
    FROM journal_entry LEFT JOIN posted USING (trans_id)
    WHERE created_by IS NOT NULL
    GROUP BY ALL
)
SELECT country, obj_type, doc_entry,
       CASE WHEN d.net IS NULL THEN 'no_document' WHEN j.net IS NULL THEN 'unposted'
            WHEN j.entries > 1 THEN 'posted_twice' WHEN d.net <> j.net THEN 'amount'
            WHEN d.day <> j.day OR d.day IS NULL OR j.day IS NULL THEN 'date' END AS issue,
       coalesce(j.entries, 0) AS entries, d.net::DECIMAL(18, 2) AS document_net, j.net::DECIMAL(18, 2) AS journal_net
FROM documents d FULL JOIN journal j USING (country, obj_type, doc_entry)
WHERE country IN ('CR', 'PA') AND obj_type IN ('13', '14') AND issue IS NOT NULL
