WITH ranked AS (
    SELECT *, row_number() OVER w AS sales_rank, sum(sales) OVER w AS cumulative_sales,
           sum(sales) OVER (PARTITION BY country) AS total
    FROM (SELECT country, product_id, sum(price_subtotal) AS sales FROM pos_order_line GROUP BY ALL)
    WHERE product_id IS NOT NULL AND sales > 0
    WINDOW w AS (PARTITION BY country ORDER BY sales DESC, product_id)
)
SELECT country, product_id, sales::DECIMAL(18, 2) AS sales, sales_rank,
       cumulative_sales::DECIMAL(18, 2) AS cumulative_sales,
       CASE WHEN cumulative_sales - sales < total * 0.80 THEN 'A'
            WHEN cumulative_sales - sales < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
