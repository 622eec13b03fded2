WITH loads AS (
    SELECT DISTINCT id, loaded_at, (loaded_at - INTERVAL 1 MICROSECOND)::DATE AS load_date FROM pos_order_line
), pauses AS (
    SELECT load_date, coalesce(load_date - lag(load_date) OVER (ORDER BY load_date) > 45, false) AS after_pause
    FROM (SELECT DISTINCT load_date FROM loads)
), credible AS (
    SELECT max(load_date) AS last_date
    FROM (SELECT load_date, sum(after_pause::INT) OVER (ORDER BY load_date) AS stretch FROM pauses)
    GROUP BY stretch
    ORDER BY if(count(*) >= 3, stretch, -1) DESC, count(*) DESC, stretch
    LIMIT 1
), frontier AS (
    SELECT max(loaded_at) AS passed
    FROM (SELECT * FROM loads ORDER BY loaded_at DESC OFFSET 1)
    WHERE load_date <= (SELECT last_date FROM credible)
), lines AS (
    SELECT l.*, s.config_name AS store, o.name, (l.create_date - INTERVAL 5 HOUR)::DATE AS business_date
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id AND s.config_name IS NOT NULL
)
SELECT country, store, business_date, count(*) AS line_count,
       sum(coalesce(price_subtotal, 0))::DECIMAL(18, 2) AS sales, sum(coalesce(qty, 0))::DECIMAL(18, 4) AS units,
       count(DISTINCT name) AS invoices
FROM lines
WHERE loaded_at BETWEEN create_date - INTERVAL 1 DAY AND business_date + INTERVAL 37 HOUR
  AND business_date + INTERVAL 37 HOUR < (SELECT passed FROM frontier)
GROUP BY ALL
