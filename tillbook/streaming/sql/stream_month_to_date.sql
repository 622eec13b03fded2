WITH months AS (
    SELECT date_trunc('month', document_date)::DATE AS month, store_name,
           sum(coalesce(total_price, 0))::DECIMAL(18, 2) AS sales,
           sum(coalesce(total_quantity, 0))::DECIMAL(18, 4) AS units,
           count(DISTINCT number) AS invoices, max(document_date) AS through_date
    FROM flat_invoice
    WHERE document_date IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, (c.sales / nullif(c.invoices, 0))::DECIMAL(38, 9)::BIGINT AS ticket, coalesce(p.sales, 0) AS sales_ly,
       coalesce((c.sales - p.sales) * 100 / nullif(p.sales, 0), 100)::DECIMAL(38, 9)::DECIMAL(18, 2) AS sales_growth
FROM months c
LEFT JOIN months p ON p.store_name IS NOT DISTINCT FROM c.store_name AND p.month = c.month - INTERVAL 1 YEAR
