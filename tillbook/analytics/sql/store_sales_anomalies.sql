WITH store_days AS (
    SELECT l.country, s.config_name AS store, (l.create_date - INTERVAL 5 HOUR)::DATE AS business_date,
           sum(coalesce(l.price_subtotal, 0))::DECIMAL(18, 2) AS sales, count(*) AS line_count
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id
    WHERE l.create_date IS NOT NULL AND s.config_name IS NOT NULL
    GROUP BY ALL
), medians AS (
    SELECT * EXCLUDE (line_count), count(*) OVER w AS peers, median(sales::DECIMAL(18, 4)) OVER w AS median_sales
    FROM store_days
    WINDOW w AS (PARTITION BY country, store, isodow(business_date))
)
SELECT *, median(abs(sales - median_sales)::DECIMAL(18, 4)) OVER (PARTITION BY country, store, isodow(business_date))
              AS mad,
       if(sales > median_sales, 'high', 'low') AS direction
FROM medians
QUALIFY peers >= 8 AND mad > 0 AND abs(sales - median_sales) > 5 * mad
