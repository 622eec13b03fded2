WITH distinct_rows AS (
    SELECT 'pos_order_line' AS table_name, country, create_date - INTERVAL 5 HOUR AS moment,
           coalesce(price_subtotal, 0) AS value, copies
    FROM (SELECT *, count(*) AS copies FROM pos_order_line GROUP BY ALL)
    UNION ALL
    SELECT 'flat_invoice', 'PE', document_date, coalesce(total_price, 0), copies
    FROM (SELECT *, count(*) AS copies FROM flat_invoice GROUP BY ALL)
    UNION ALL
    SELECT 'branch_movement', 'VE', f_fecha, coalesce(total, 0), copies
    FROM (SELECT *, count(*) AS copies FROM branch_movement GROUP BY ALL)
)
SELECT table_name, country, date_trunc('month', moment)::DATE AS month, sum(copies)::BIGINT AS row_count,
       sum(value * copies)::DECIMAL(18, 2) AS amount, (sum(copies) - count(*))::BIGINT AS surplus_rows,
       (sum(value * copies) - sum(value))::DECIMAL(18, 2) AS surplus_amount, max(copies) AS max_copies
FROM distinct_rows
GROUP BY ALL
