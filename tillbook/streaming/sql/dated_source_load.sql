WITH dated (table_name, country, business_date, amount, loaded_at) AS (
    SELECT 'pos_order', country, (create_date - INTERVAL 5 HOUR)::DATE, 0, loaded_at FROM pos_order
    UNION ALL
    SELECT 'pos_order_line', country, (create_date - INTERVAL 5 HOUR)::DATE, price_subtotal, loaded_at
    FROM pos_order_line
    UNION ALL
    SELECT 'sale_order_line', 'GT', (date_order - INTERVAL 5 HOUR)::DATE, price_subtotal, loaded_at FROM sale_order_line
    UNION ALL
    SELECT 'ledger_document', country, doc_date::DATE, list_sum([l.line_total FOR l IN doc_lines]), loaded_at
    FROM ledger_document
    UNION ALL
    SELECT 'journal_entry', country, ref_date::DATE, list_sum([l.debit FOR l IN entry_lines]), loaded_at
    FROM journal_entry
    UNION ALL SELECT 'flat_invoice', 'PE', document_date, total_price, loaded_at FROM flat_invoice
    UNION ALL SELECT 'branch_movement', 'VE', f_fecha, total, loaded_at FROM branch_movement
)
SELECT table_name, country, business_date, count(*) AS row_count,
       count(*) FILTER (loaded_at > '2025-03-16 13:00') AS added_rows,
       sum(coalesce(amount, 0))::DECIMAL(18, 2) AS amount, max(loaded_at) AS last_loaded_at
FROM dated
GROUP BY ALL
