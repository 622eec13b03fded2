WITH user_days AS (
    SELECT (o.create_date - INTERVAL 5 HOUR)::DATE AS business_date, l.create_uid AS user_id,
           sum(coalesce(l.price_subtotal, 0)) AS sales
    FROM pos_order_line l JOIN pos_order o ON o.id = l.order_id
    WHERE l.country = 'GT' AND o.state = 'invoiced' AND o.create_date IS NOT NULL
    GROUP BY ALL
)
SELECT business_date, user_id, sales::DECIMAL(18, 2) AS sales, r.rate_date, r.rate::DECIMAL(18, 4) AS rate,
       (sales * round(r.rate, 4))::DECIMAL(18, 2) AS sales_usd
FROM user_days
ASOF LEFT JOIN (FROM fx_rate WHERE origin = 'table' AND currency_id = 2) r ON r.rate_date <= business_date + 1
