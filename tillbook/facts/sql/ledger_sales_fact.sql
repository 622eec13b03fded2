WITH lines AS (
    SELECT if(obj_type = '13', 'invoice', 'credit_note') AS kind, doc_entry AS doc_id, position, doc_date AS moment,
           line.ocr_code AS centre, line.acct_code AS account,
           sign * round(coalesce(line.line_total, 0)::DECIMAL(28, 2) * (100 - coalesce(disc_prcnt, 0)) * 0.01, 2)
               AS amount,
           sign * coalesce(line.quantity, 0) AS units
    FROM (SELECT *, unnest(doc_lines) AS line, generate_subscripts(doc_lines, 1) AS position,
                 if(obj_type = '14', -1, 1) AS sign
          FROM ledger_document)
    WHERE country = 'CR' AND obj_type IN ('13', '14')
    UNION ALL
    SELECT 'manual', trans_id, position, ref_date, line.profit_code, line.account,
           coalesce(line.credit, 0) - coalesce(line.debit, 0), 0
    FROM (SELECT *, unnest(entry_lines) AS line, generate_subscripts(entry_lines, 1) AS position FROM journal_entry)
    WHERE country = 'CR' AND trans_type = '30'
)
SELECT kind, doc_id, (position - 1)::INT AS line_pos, moment::DATE AS business_date, centre,
       if(centre IN ('BOD001', 'ECOM102', 'EXP102', 'Vta_May') OR coalesce(name, '') = '', 'CANAL MODERNO', name)
           AS store,
       amount::DECIMAL(18, 2) AS amount, units::DECIMAL(18, 4) AS units
FROM lines
LEFT JOIN (SELECT col0, min(col1) AS name FROM business_units WHERE country = 'CR' GROUP BY col0) ON col0 = centre
WHERE account IN ('41209501', '41209504', '41209505', '41359501', '41750201', '41750301')
