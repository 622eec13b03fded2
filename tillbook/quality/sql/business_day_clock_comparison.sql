WITH lines AS (
    SELECT l.country, l.order_id, coalesce(l.price_subtotal, 0) AS amount, l.create_date::DATE AS calendar_day,
           (l.create_date - INTERVAL 5 HOUR)::DATE AS line_day, (o.create_date - INTERVAL 5 HOUR)::DATE AS order_day
    FROM pos_order_line l JOIN pos_order o ON o.id = l.order_id
    WHERE l.create_date IS NOT NULL AND o.create_date IS NOT NULL
)
SELECT country, sale_date, sum(if(sale_date = line_day, amount, 0))::DECIMAL(18, 2) AS sales_by_line,
       sum(if(sale_date = order_day, amount, 0))::DECIMAL(18, 2) AS sales_by_order,
       sum(if(sale_date = calendar_day, amount, 0))::DECIMAL(18, 2) AS sales_by_calendar,
       count(*) FILTER (sale_date = order_day AND sale_date <> line_day) AS moved_lines,
       count(DISTINCT order_id) FILTER (sale_date = order_day AND sale_date <> line_day) AS moved_orders
FROM (SELECT *, unnest(list_distinct([line_day, order_day, calendar_day])) AS sale_date FROM lines)
GROUP BY ALL
