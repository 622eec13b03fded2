WITH store_days AS (
    SELECT l.country, s.config_name AS store, (l.create_date - INTERVAL 5 HOUR)::DATE AS business_date,
           sum(coalesce(l.price_subtotal, 0))::DECIMAL(18, 2) AS sales, count(*) AS line_count
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id
    WHERE l.create_date IS NOT NULL AND s.config_name IS NOT NULL
    GROUP BY ALL
)
SELECT c.country, c.store, c.business_date, c.sales, coalesce(d.sales, 0) AS sales_same_date,
       coalesce(w.sales, 0) AS sales_same_weekday,
       coalesce((c.sales - d.sales) * 100 / nullif(d.sales, 0), 100)::DECIMAL(38, 9)::DECIMAL(18, 2)
           AS growth_same_date,
       coalesce((c.sales - w.sales) * 100 / nullif(w.sales, 0), 100)::DECIMAL(38, 9)::DECIMAL(18, 2)
           AS growth_same_weekday
FROM store_days c
LEFT JOIN store_days d
  ON d.country = c.country AND d.store = c.store AND d.business_date = c.business_date - INTERVAL 1 YEAR
LEFT JOIN store_days w ON w.country = c.country AND w.store = c.store AND w.business_date = c.business_date - 364
