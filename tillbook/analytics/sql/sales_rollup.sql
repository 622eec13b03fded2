WITH lines AS (
    SELECT l.country, date_trunc('month', l.create_date - INTERVAL 5 HOUR)::DATE AS month, s.config_name AS store,
           p.categ_name AS category, l.order_id, coalesce(l.price_subtotal, 0) AS amount, coalesce(l.qty, 0) AS qty
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id AND s.config_name IS NOT NULL
    LEFT JOIN product_product p ON p.id = l.product_id
    WHERE l.create_date IS NOT NULL
)
SELECT CASE grouping(month, store, category) WHEN 0 THEN 'category' WHEN 1 THEN 'store' WHEN 3 THEN 'month'
            ELSE 'country' END AS grain,
       country, month, store, category, sum(amount)::DECIMAL(18, 2) AS sales, sum(qty)::DECIMAL(18, 4) AS units,
       count(DISTINCT order_id) AS orders,
       (sum(amount) / count(DISTINCT order_id))::DECIMAL(38, 9)::DECIMAL(18, 2) AS ticket
FROM lines
GROUP BY country, ROLLUP (month, store, category)
