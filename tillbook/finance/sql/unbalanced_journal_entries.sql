WITH revenue_accounts AS (
    SELECT 'CR' AS country,
           unnest(['41209501', '41209504', '41209505', '41359501', '41750201', '41750301']) AS account
    UNION ALL
    SELECT 'PA', unnest(['401001', '401009', '401010', '401011'])
), lines AS (
    SELECT trans_id, coalesce(line.debit, 0) AS debit, coalesce(line.credit, 0) AS credit,
           a.account IS NOT NULL AS is_revenue
    FROM (SELECT *, unnest(entry_lines) AS line FROM journal_entry) j
    LEFT JOIN revenue_accounts a ON a.country = j.country AND a.account = line.account
)
SELECT j.trans_id, country, trans_type, ref_date::DATE AS entry_date, count(l.trans_id) AS line_count,
       coalesce(sum(l.debit), 0)::DECIMAL(18, 2) AS debit, coalesce(sum(l.credit), 0)::DECIMAL(18, 2) AS credit,
       coalesce(sum(l.debit - l.credit), 0)::DECIMAL(18, 2) AS difference,
       sum(if(is_revenue, l.credit - l.debit, 0))::DECIMAL(18, 2) AS revenue
FROM journal_entry j LEFT JOIN lines l ON l.trans_id = j.trans_id
GROUP BY ALL
HAVING line_count = 0 OR difference <> 0
