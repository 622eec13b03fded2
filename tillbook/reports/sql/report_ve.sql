WITH periods(period, first_day) AS (VALUES ('day', 15), ('mtd', 1)), feed AS (
    SELECT max(if(json_type(quote) IN ('DOUBLE', 'UBIGINT', 'BIGINT'), TRY_CAST(quote AS DOUBLE), NULL)) AS rate
    FROM (SELECT *, TRY_CAST(payload AS JSON) -> '$.rates.VES' AS quote FROM fx_rate)
    WHERE origin = 'feed' AND currency_id = 2 AND rate_date = DATE '2025-03-16' AND TRY_CAST(quote AS DOUBLE) > 0
), locations AS (
    SELECT period, year(f_fecha) AS year, c_localidad AS code, sum(coalesce(total, 0)) AS sales,
           sum(coalesce(cantidad, 0)) AS units, count(DISTINCT id) AS invoices, count(*) AS line_count
    FROM branch_movement JOIN periods ON month(f_fecha) = 3 AND day(f_fecha) BETWEEN first_day AND 15
    WHERE c_concepto = 'VEN'
    GROUP BY ALL
), branches AS (
    SELECT c.period, b.store, sum(c.sales) AS sales, sum(c.units) AS units, sum(round(c.units)) AS whole_units,
           sum(c.invoices) AS invoices, sum(round((c.sales * 1.12 / c.line_count)::DECIMAL(38, 9))) AS ticket,
           coalesce(sum(p.sales), 0) AS sales_ly, coalesce(sum(p.units), 0) AS units_ly,
           coalesce(sum(p.invoices), 0) AS invoices_ly
    FROM locations c
    JOIN (SELECT col0, min(col1) AS store FROM business_units WHERE country = 'VE' GROUP BY col0) b
      ON b.col0 = c.code
    LEFT JOIN locations p ON p.year = 2024 AND p.period = c.period AND p.code = c.code
    WHERE c.year = 2025
    GROUP BY ALL
), stores AS (
    SELECT period, 'store' AS row_kind, store, row_number() OVER (PARTITION BY period ORDER BY store) AS row_no,
           round(sales) AS sales, round((round(sales) / (SELECT rate FROM feed))::DECIMAL(38, 9), 2) AS sales_usd,
           whole_units AS units, invoices, ticket::DECIMAL(38, 9) AS ticket,
           (ticket / (SELECT rate FROM feed))::DECIMAL(38, 9) AS ticket_usd,
           round(if(0 IN (sales, sales_ly), 100, (sales - sales_ly) * 100 / sales_ly)::DECIMAL(38, 9), 2)
               AS sales_growth,
           round(if(0 IN (units, units_ly), 100, (units - units_ly) * 100 / units_ly)::DECIMAL(38, 9), 2)
               AS units_growth,
           round(if(0 IN (invoices, invoices_ly), 100, (invoices - invoices_ly) * 100 / invoices_ly)
                 ::DECIMAL(38, 9), 2) AS invoices_growth
    FROM branches
), report AS (
    FROM stores
    UNION ALL
    SELECT period, 'total', 'Total', NULL, sum(sales), sum(sales_usd), sum(units), sum(invoices),
           (sum(sales) / nullif(sum(invoices), 0))::DECIMAL(38, 9),
           (sum(sales_usd) / nullif(sum(invoices), 0))::DECIMAL(38, 9),
           avg(sales_growth)::DECIMAL(38, 9), avg(units_growth)::DECIMAL(38, 9), avg(invoices_growth)::DECIMAL(38, 9)
    FROM stores GROUP BY period
)
SELECT period, row_kind, store, row_no::INT AS row_no, sales::DECIMAL(18, 2) AS sales,
       sales_usd::DECIMAL(18, 2) AS sales_usd, units::BIGINT AS units, invoices::BIGINT AS invoices,
       ticket::DECIMAL(18, 2) AS ticket, ticket_usd::DECIMAL(18, 2) AS ticket_usd,
       sales_growth::DECIMAL(18, 2) AS sales_growth, units_growth::DECIMAL(18, 2) AS units_growth,
       invoices_growth::DECIMAL(18, 2) AS invoices_growth
FROM report
