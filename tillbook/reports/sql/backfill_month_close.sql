WITH locations AS (
    SELECT c_localidad AS code, date_trunc('month', f_fecha) AS month, sum(coalesce(total, 0)) AS sales,
           sum(coalesce(cantidad, 0)) AS units, count(DISTINCT id) AS invoices, count(*) AS line_count
    FROM branch_movement
    WHERE c_concepto = 'VEN' AND f_fecha IS NOT NULL
    GROUP BY ALL
), branches AS (
    SELECT (c.month + INTERVAL 1 MONTH)::DATE AS run_date, b.store, count(*) AS locations, sum(c.sales) AS sales,
           coalesce(sum(p.sales), 0) AS sales_ly, sum(c.units) AS units, sum(c.invoices) AS invoices,
           sum(round((c.sales * 1.12 / c.line_count)::DECIMAL(38, 9))) AS uplifted_ticket
    FROM locations c
    JOIN (SELECT col0, min(col1) AS store FROM business_units WHERE country = 'VE' GROUP BY col0) b
      ON b.col0 = c.code
    LEFT JOIN locations p ON p.code = c.code AND p.month = c.month - INTERVAL 1 YEAR
    GROUP BY ALL
)
SELECT run_date, store, locations, sales::DECIMAL(18, 2) AS sales, sales_ly::DECIMAL(18, 2) AS sales_ly,
       units::DECIMAL(18, 4) AS units, invoices::BIGINT AS invoices, uplifted_ticket::BIGINT AS uplifted_ticket,
       (sales / nullif(invoices, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS plain_ticket,
       if(0 IN (sales, sales_ly), 100, (sales - sales_ly) * 100 / sales_ly)::DECIMAL(38, 9)::DECIMAL(18, 2)
           AS sales_growth
FROM branches
