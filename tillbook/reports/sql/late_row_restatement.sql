WITH lines AS (
    SELECT l.country, s.config_name AS store, (l.create_date - INTERVAL 5 HOUR)::DATE AS business_date, o.name,
           coalesce(l.price_subtotal, 0) AS amount, coalesce(l.qty, 0) AS qty, l.loaded_at
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id
    WHERE l.create_date IS NOT NULL AND s.config_name IS NOT NULL
)
SELECT country, store, business_date,
       coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(18, 2) AS reported_sales,
       sum(amount)::DECIMAL(18, 2) AS final_sales,
       count(DISTINCT name) FILTER (NOT late) AS reported_invoices, count(DISTINCT name) AS final_invoices,
       count(*) FILTER (late) AS late_lines,
       max(loaded_at)::DATE + if(max(loaded_at)::TIME > TIME '13:00:00', 1, 0) AS settled_run
FROM (SELECT *, loaded_at > business_date + INTERVAL 37 HOUR AS late FROM lines)
GROUP BY ALL
HAVING bool_or(late)
