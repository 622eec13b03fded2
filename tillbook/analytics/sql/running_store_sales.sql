WITH store_days AS (
    SELECT l.country, s.config_name AS store, (l.create_date - INTERVAL 5 HOUR)::DATE AS business_date,
           sum(coalesce(l.price_subtotal, 0))::DECIMAL(18, 2) AS sales, count(*) AS line_count
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id
    WHERE l.create_date IS NOT NULL AND s.config_name IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT country, store, business_date, coalesce(line_count, 0) AS line_count, coalesce(sales, 0) AS sales
    FROM (SELECT country, store,
                 unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE AS business_date
          FROM store_days GROUP BY country, store)
    LEFT JOIN store_days USING (country, store, business_date)
)
SELECT *,
       sum(sales) OVER (PARTITION BY country, store, date_trunc('month', business_date) ORDER BY business_date)
           ::DECIMAL(18, 2) AS sales_mtd,
       sum(sales) OVER (PARTITION BY country, store, year(business_date) ORDER BY business_date)
           ::DECIMAL(18, 2) AS sales_ytd,
       sum(sales) OVER (PARTITION BY country, store ORDER BY business_date RANGE INTERVAL 6 DAY PRECEDING)
           ::DECIMAL(18, 2) AS sales_7d
FROM series
