WITH subtotals AS (
    SELECT l.country, s.config_name, (l.create_date - INTERVAL 5 HOUR)::DATE AS business_date, u.id,
           sum(coalesce(l.price_subtotal, 0)) AS sales
    FROM pos_order_line l
    JOIN res_users u ON u.id = l.create_uid
    JOIN pos_order o ON o.id = l.order_id AND o.state = 'invoiced'
    JOIN pos_session s ON s.id = o.session_id AND s.config_name IS NOT NULL
    WHERE l.create_date IS NOT NULL
    GROUP BY ALL
)
SELECT country, upper(config_name) AS store, business_date, count(*) AS subtotals,
       count(*) FILTER (sales < 0) AS negative_subtotals, sum(sales)::DECIMAL(18, 2) AS net_sales,
       sum(abs(sales))::DECIMAL(18, 2) AS reported_sales, sum(abs(sales) - sales)::DECIMAL(18, 2) AS inflation
FROM subtotals
GROUP BY ALL
HAVING min(sales) < 0
