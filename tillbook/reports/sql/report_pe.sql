WITH periods(period, first_day) AS (VALUES ('day', 15), ('mtd', 1)), feed AS (
    SELECT max(if(json_type(quote) IN ('DOUBLE', 'UBIGINT', 'BIGINT'), TRY_CAST(quote AS DOUBLE), NULL)) AS rate
    FROM (SELECT *, TRY_CAST(payload AS JSON) -> '$.rates.PEN' AS quote FROM fx_rate)
    WHERE origin = 'feed' AND currency_id = 2 AND rate_date = DATE '2025-03-16' AND TRY_CAST(quote AS DOUBLE) > 0
), years AS (
    SELECT period, year(document_date) AS year, store_name, store_departament,
           sum(coalesce(total_price, 0)) AS sales, sum(coalesce(total_quantity, 0)) AS units,
           count(DISTINCT number) AS invoices
    FROM flat_invoice JOIN periods ON month(document_date) = 3 AND day(document_date) BETWEEN first_day AND 15
    GROUP BY ALL
), pairs AS (
    SELECT period, store_name, store_departament, c.year,
           coalesce(c.sales, 0) AS sales, coalesce(p.sales, 0) AS sales_ly,
           coalesce(c.units, 0) AS units, coalesce(p.units, 0) AS units_ly,
           coalesce(c.invoices, 0) AS invoices, coalesce(p.invoices, 0) AS invoices_ly
    FROM (FROM years WHERE year = 2025) c
    FULL JOIN (FROM years WHERE year = 2024) p USING (period, store_name, store_departament)
), stores AS (
    SELECT period, 'store' AS row_kind,
           row_number() OVER (PARTITION BY period ORDER BY store_name, store_departament, year) AS row_no,
           store_name, store_departament, sales, sales_ly,
           round((sales / (SELECT rate FROM feed))::DECIMAL(38, 9), 2) AS sales_usd,
           round(units) AS units, round(units_ly) AS units_ly, invoices, invoices_ly,
           round(if(sales_ly = 0, 100, (sales - sales_ly) * 100 / sales_ly)::DECIMAL(38, 9), 2) AS sales_growth,
           round(if(units_ly = 0, 100, (units - units_ly) * 100 / units_ly)::DECIMAL(38, 9), 2) AS units_growth,
           round(if(invoices_ly = 0, 100, (invoices - invoices_ly) * 100 / invoices_ly)::DECIMAL(38, 9), 2)
               AS invoices_growth
    FROM pairs
), report AS (
    FROM stores
    UNION ALL
    SELECT period, 'total', NULL, NULL, NULL, sum(sales), sum(sales_ly), sum(sales_usd), sum(units), sum(units_ly),
           sum(invoices), sum(invoices_ly), avg(sales_growth)::DECIMAL(38, 9), avg(units_growth)::DECIMAL(38, 9),
           avg(invoices_growth)::DECIMAL(38, 9)
    FROM stores GROUP BY period
)
SELECT period, row_kind, row_no::INT AS row_no, store_name, store_departament, sales::DECIMAL(18, 2) AS sales,
       sales_ly::DECIMAL(18, 2) AS sales_ly, sales_usd::DECIMAL(18, 2) AS sales_usd, units::BIGINT AS units,
       units_ly::BIGINT AS units_ly, invoices::BIGINT AS invoices, invoices_ly::BIGINT AS invoices_ly,
       (sales / nullif(invoices, 0))::DECIMAL(38, 9)::BIGINT AS ticket,
       (sales_usd / nullif(invoices, 0))::DECIMAL(38, 9)::BIGINT AS ticket_usd,
       sales_growth::DECIMAL(18, 2) AS sales_growth, units_growth::DECIMAL(18, 2) AS units_growth,
       invoices_growth::DECIMAL(18, 2) AS invoices_growth
FROM report
