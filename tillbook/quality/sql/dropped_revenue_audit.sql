WITH lines AS (
    SELECT l.country, l.price_subtotal, if(l.country IN ('GT', 'HN'), o.create_date, l.create_date) AS clock,
           CASE WHEN o.id IS NULL THEN 'no_order'
                WHEN clock IS NULL THEN 'no_date'
                WHEN l.country IN ('BO', 'GT', 'HN') AND o.state IS DISTINCT FROM 'invoiced' THEN 'not_invoiced'
                WHEN l.country IN ('BO', 'MX', 'SV') AND s.config_name IS NULL THEN 'no_store'
                WHEN l.country IN ('HN', 'MX') AND p.categ_name IS NULL THEN 'no_category'
                WHEN l.country IN ('BO', 'HN') AND u.id IS NULL THEN 'no_user'
                WHEN l.country = 'HN' AND coalesce(len(u.branches), 0) = 0 THEN 'no_branch'
                WHEN l.country = 'HN' AND len([b FOR b IN u.branches IF b = 'CANAL MODERNO']) = len(u.branches)
                    THEN 'channel'
                ELSE 'reported' END AS outcome
    FROM pos_order_line l
    LEFT JOIN pos_order o ON o.id = l.order_id
    LEFT JOIN pos_session s ON s.id = o.session_id
    LEFT JOIN product_product p ON p.id = l.product_id
    LEFT JOIN res_users u ON u.id = l.create_uid
)
SELECT country, date_trunc('month', clock - INTERVAL 5 HOUR)::DATE AS month, outcome, count(*) AS line_count,
       sum(coalesce(price_subtotal, 0))::DECIMAL(18, 2) AS sales
FROM lines
GROUP BY ALL
