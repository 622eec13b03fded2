WITH store_months AS (
    SELECT l.country, s.config_name AS store, date_trunc('month', l.create_date - INTERVAL 5 HOUR)::DATE AS month,
           sum(coalesce(l.price_subtotal, 0))::DECIMAL(18, 2) AS sales
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id
    WHERE l.create_date IS NOT NULL AND s.config_name IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT c.country, c.month, m.store, sum(sales) FILTER (m.month = c.month) AS now,
           sum(sales) FILTER (m.month < c.month) AS before
    FROM (SELECT country, month FROM store_months
          INTERSECT SELECT country, (month + INTERVAL 1 YEAR)::DATE FROM store_months) c
    JOIN store_months m ON m.country = c.country AND m.month IN (c.month, c.month - INTERVAL 1 YEAR)
    GROUP BY ALL
)
SELECT country, store, month, coalesce(now, 0)::DECIMAL(18, 2) AS sales,
       coalesce(before, 0)::DECIMAL(18, 2) AS sales_ly,
       if(sales_ly = 0, 100, (sales - sales_ly) * 100 / sales_ly)::DECIMAL(38, 9)::DECIMAL(18, 2) AS growth_standard,
       if(sales_ly <> 0 AND sales = 0, 0, growth_standard) AS growth_closed_zero,
       if(sales = 0, 100, growth_standard) AS growth_closed_hundred, now IS NOT NULL AS active
FROM compared
