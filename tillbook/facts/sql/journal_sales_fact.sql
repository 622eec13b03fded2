WITH postings AS (
    SELECT trans_id, trans_type, created_by, ref_date::DATE AS business_date, position, line.*
    FROM (SELECT *, unnest(entry_lines) AS line, generate_subscripts(entry_lines, 1) AS position FROM journal_entry)
    WHERE country = 'PA' AND line.account IN ('401001', '401009', '401010', '401011')
), document_lines AS (
    SELECT obj_type, doc_entry, position, line.*, if(obj_type = '14', -1, 1) AS sign,
           coalesce(disc_sum / nullif(max(line.vis_order) OVER (PARTITION BY obj_type, doc_entry) + 1, 0), 0)
               ::DECIMAL(38, 11)::DECIMAL(24, 6) AS discount_share
    FROM (SELECT *, unnest(doc_lines) AS line, generate_subscripts(doc_lines, 1) AS position FROM ledger_document)
    WHERE country = 'PA' AND obj_type IN ('13', '14')
)
SELECT trans_id, (position - 1)::INT AS line_pos, trans_type, business_date, account, centre, discount_share,
       (sign * (coalesce(line_total, 0) - discount_share))::DECIMAL(24, 6) AS amount,
       (sign * coalesce(quantity, 0))::DECIMAL(18, 4) AS units
FROM (SELECT trans_id, trans_type, created_by, business_date, account, min(profit_code) AS centre
      FROM postings GROUP BY ALL)
JOIN document_lines ON obj_type = trans_type AND doc_entry = created_by AND acct_code = account
UNION ALL
SELECT trans_id, (position - 1)::INT, trans_type, business_date, account, profit_code, 0,
       coalesce(credit, 0) - coalesce(debit, 0), 0
FROM postings WHERE trans_type = '30'
