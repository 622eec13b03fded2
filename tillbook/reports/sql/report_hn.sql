WITH periods(period, first_day, last_day) AS (
    VALUES ('day', DATE '2025-03-15', DATE '2025-03-15'), ('mtd', DATE '2025-03-01', DATE '2025-03-15')
), feed AS (
    SELECT max(if(json_type(quote) IN ('DOUBLE', 'UBIGINT', 'BIGINT'), TRY_CAST(quote AS DOUBLE), NULL)) AS rate
    FROM (SELECT *, TRY_CAST(payload AS JSON) -> '$.rates.HNL' AS quote FROM fx_rate)
    WHERE origin = 'feed' AND currency_id = 2 AND rate_date = DATE '2025-03-16' AND TRY_CAST(quote AS DOUBLE) > 0
), sellers AS (
    SELECT period, u.branch, u.id AS user_id, sum(coalesce(l.price_subtotal, 0)) AS sales,
           round(sum(CASE
               WHEN p.categ_name = 'BOLSA'
                 OR regexp_matches(p.categ_name, 'B-REGALO / SUMINISTROS|CUPON|GIFTCARDS|PROMOCIONES') THEN 0
               ELSE coalesce(l.qty, 0) END)) AS units,
           count(DISTINCT o.name) AS invoices
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id AND o.state = 'invoiced'
    JOIN product_product p ON p.id = l.product_id AND p.categ_name IS NOT NULL
    JOIN (SELECT id, unnest(branches) AS branch FROM res_users) u ON u.id = l.create_uid
    JOIN periods ON (o.create_date - INTERVAL 5 HOUR)::DATE BETWEEN first_day AND last_day
    WHERE l.country = 'HN' AND u.branch IS DISTINCT FROM 'CANAL MODERNO'
    GROUP BY ALL
), stores AS (
    SELECT *, round((sales / (SELECT rate FROM feed))::DECIMAL(38, 9), 2) AS sales_usd,
           array_to_string([upper(run[1]) || run[2:]
                            FOR run IN regexp_extract_all(lower(branch), '[\pL\pN]+|[^\pL\pN]*')], '') AS store
    FROM sellers
), report AS (
    SELECT period, 'store' AS row_kind, branch, user_id, store,
           row_number() OVER (PARTITION BY period ORDER BY store, branch, user_id) AS row_no,
           sales, sales_usd, units, invoices, greatest(invoices, 1) AS divisor
    FROM stores
    UNION ALL
    SELECT period, 'total', NULL, NULL, 'Total', NULL,
           sum(sales), sum(sales_usd), sum(units), sum(invoices), sum(invoices)
    FROM stores GROUP BY period
)
SELECT period, row_kind, branch, user_id, store, row_no::INT AS row_no, sales::DECIMAL(18, 2) AS sales,
       sales_usd::DECIMAL(18, 2) AS sales_usd, units::BIGINT AS units, invoices::BIGINT AS invoices,
       if(divisor = 0, 0, sales / divisor)::DECIMAL(38, 9)::BIGINT AS ticket,
       if(divisor = 0, sales_usd * 0, sales_usd / divisor)::DECIMAL(38, 9)::BIGINT AS ticket_usd
FROM report
