WITH rates AS (
    SELECT rate_date, TRY_CAST(payload AS JSON) -> '$.rates.VES' AS quote
    FROM fx_rate
    WHERE origin = 'feed' AND currency_id = 2
      AND json_type(quote) IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND TRY_CAST(quote AS DOUBLE) > 0
), months AS (
    SELECT m.*, r.quote::DOUBLE AS rate
    FROM (SELECT c_localidad AS location, date_trunc('month', f_fecha)::DATE AS month,
                 sum(coalesce(total, 0))::DECIMAL(18, 2) AS sales
          FROM branch_movement WHERE c_concepto = 'VEN' GROUP BY ALL) m
    ASOF LEFT JOIN rates r ON r.rate_date <= last_day(m.month)
), dollars AS (
    SELECT c.location, c.month, c.sales, p.sales AS sales_ly,
           (c.sales / c.rate)::DECIMAL(38, 9)::DECIMAL(18, 2) AS sales_usd,
           (p.sales / p.rate)::DECIMAL(38, 9)::DECIMAL(18, 2) AS sales_usd_ly,
           (p.sales / c.rate)::DECIMAL(38, 9)::DECIMAL(18, 2) AS constant_usd_ly
    FROM months c JOIN months p ON p.location = c.location AND p.month = c.month - INTERVAL 1 YEAR
)
SELECT *, ((sales_usd - sales_usd_ly) * 100 / nullif(sales_usd_ly, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS usd_growth,
       ((sales_usd - constant_usd_ly) * 100 / nullif(constant_usd_ly, 0))::DECIMAL(38, 9)::DECIMAL(18, 2)
           AS constant_growth,
       (constant_usd_ly - sales_usd_ly)::DECIMAL(18, 2) AS rate_effect
FROM dollars
