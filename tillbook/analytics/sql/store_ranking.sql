WITH store_months AS (
    SELECT l.country, s.config_name AS store, date_trunc('month', l.create_date - INTERVAL 5 HOUR)::DATE AS month,
           sum(coalesce(l.price_subtotal, 0))::DECIMAL(18, 2) AS sales
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id
    WHERE l.create_date IS NOT NULL AND s.config_name IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country, month ORDER BY sales DESC, store)::INT AS sales_rank,
           sales * 100 / nullif(sum(sales) OVER (PARTITION BY country, month), 0) AS share
    FROM store_months
)
SELECT c.country, c.month, c.store, c.sales, c.sales_rank, p.sales_rank AS previous_rank,
       p.sales_rank - c.sales_rank AS places_gained, c.share::DECIMAL(38, 9)::DECIMAL(18, 2) AS share
FROM ranked c
LEFT JOIN ranked p ON p.country = c.country AND p.store = c.store AND p.month = c.month - INTERVAL 1 MONTH
