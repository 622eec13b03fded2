WITH revenue_accounts AS (
    SELECT 'CR' AS country,
           unnest(['41209501', '41209504', '41209505', '41359501', '41750201', '41750301']) AS account
    UNION ALL
    SELECT 'PA', unnest(['401001', '401009', '401010', '401011'])
), lines AS (
    SELECT country, obj_type, doc_entry, (position - 1)::INT AS line_pos, disc_sum, line.vis_order, line.acct_code,
           coalesce(line.line_total, 0)::DECIMAL(28, 2) AS value
    FROM (SELECT *, unnest(doc_lines) AS line, generate_subscripts(doc_lines, 1) AS position FROM ledger_document)
    WHERE disc_sum <> 0
), shares AS (
    SELECT *, (disc_sum / nullif(max(vis_order) OVER document + 1, 0))::DECIMAL(38, 9)::DECIMAL(24, 6) AS equal_share,
           -- Whole-number division to three places, so that rounding to cents is exact.
           round(coalesce((disc_sum * value * 100000)::HUGEINT // nullif(sum(value * 100) OVER document, 0)::HUGEINT, 0)
                 ::DECIMAL(30, 0) * 0.001, 2) AS share,
           row_number() OVER (document ORDER BY value DESC, line_pos) = 1 AS largest
    FROM lines
    WINDOW document AS (PARTITION BY country, obj_type, doc_entry)
)
SELECT s.country, obj_type, doc_entry, line_pos, equal_share,
       (share + if(largest, disc_sum - sum(share) OVER (PARTITION BY s.country, obj_type, doc_entry), 0))
           ::DECIMAL(18, 2) AS value_share,
       a.account IS NOT NULL AS deducted
FROM shares s LEFT JOIN revenue_accounts a ON a.country = s.country AND a.account = s.acct_code
