WITH lines AS (
    SELECT l.country, s.config_name AS store, (l.create_date - INTERVAL 5 HOUR)::DATE AS business_date, o.name,
           coalesce(l.price_subtotal, 0) AS amount, coalesce(l.qty, 0) AS qty, l.loaded_at
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id
    WHERE l.create_date IS NOT NULL AND s.config_name IS NOT NULL
)
SELECT business_date + 1 AS run_date, country, store, if(isodow(business_date + 1) = 1, 2, 1) AS revision,
       count(*) AS line_count, sum(amount)::DECIMAL(18, 2) AS sales, sum(qty)::DECIMAL(18, 4) AS units,
       count(DISTINCT name) AS invoices
FROM lines
WHERE isodow(business_date + 1) = 1 OR loaded_at <= business_date + INTERVAL 37 HOUR
GROUP BY ALL
