WITH user_months AS (
    SELECT l.country, date_trunc('month', o.create_date - INTERVAL 5 HOUR)::DATE AS month, l.create_uid,
           sum(coalesce(l.price_subtotal, 0)) AS sales
    FROM pos_order_line l JOIN pos_order o ON o.id = l.order_id
    WHERE o.state = 'invoiced' AND o.create_date IS NOT NULL
    GROUP BY ALL
), branches AS (
    SELECT country, month, branch, count(DISTINCT id) AS users, count(DISTINCT id) FILTER (size > 1) AS shared_users,
           sum(sales)::DECIMAL(18, 2) AS reported_sales,
           sum(round((sales / size)::DECIMAL(38, 7), 2))::DECIMAL(18, 2) AS fair_sales
    FROM user_months
    JOIN (SELECT id, len(branches) AS size, unnest(branches) AS branch FROM res_users) ON id = create_uid
    GROUP BY ALL
)
SELECT *, (reported_sales - fair_sales)::DECIMAL(18, 2) AS overstated FROM branches
