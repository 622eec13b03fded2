WITH records(table_name, record) AS (
    SELECT 'pos_order', to_json(t) FROM pos_order t
    UNION ALL SELECT 'pos_order_line', to_json(t) FROM pos_order_line t
    UNION ALL SELECT 'pos_session', to_json(t) FROM pos_session t
    UNION ALL SELECT 'product_product', to_json(t) FROM product_product t
    UNION ALL SELECT 'res_users', to_json(t) FROM res_users t
    UNION ALL SELECT 'sale_order_line', to_json(t) FROM sale_order_line t
    UNION ALL SELECT 'ledger_document', to_json(t) FROM ledger_document t
    UNION ALL SELECT 'journal_entry', to_json(t) FROM journal_entry t
    UNION ALL SELECT 'business_units', to_json(t) FROM business_units t
    UNION ALL SELECT 'flat_invoice', to_json(t) FROM flat_invoice t
    UNION ALL SELECT 'branch_movement', to_json(t) FROM branch_movement t
    UNION ALL SELECT 'fx_rate', to_json(t) FROM fx_rate t
), cells AS (
    SELECT c.table_name, c.column_name, c.data_type, record IS NOT NULL AS present, record ->> c.column_name AS value
    FROM information_schema.columns c LEFT JOIN records r ON r.table_name = c.table_name
    WHERE c.table_name IN (
        'pos_order', 'pos_order_line', 'pos_session', 'product_product', 'res_users', 'sale_order_line',
        'ledger_document', 'journal_entry', 'business_units', 'flat_invoice', 'branch_movement', 'fx_rate'
    )
)
SELECT table_name, column_name, count(*) FILTER (present) AS row_count,
       count(*) FILTER (present AND value IS NULL) AS null_count,
       count(*) FILTER (if(data_type = 'VARCHAR', trim(value, ' ') = '', value = '[]')) AS blank_count,
       count(*) FILTER (regexp_matches(data_type, '^(BIGINT|DECIMAL)') AND value LIKE '-%') AS negative_count,
       min(if(data_type IN ('DATE', 'TIMESTAMP'), value, NULL)::TIMESTAMP)::DATE AS first_date,
       max(if(data_type IN ('DATE', 'TIMESTAMP'), value, NULL)::TIMESTAMP)::DATE AS last_date
FROM cells
GROUP BY ALL
