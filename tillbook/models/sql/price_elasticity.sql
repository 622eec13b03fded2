WITH lines AS (
    SELECT l.country, p.categ_name AS category, l.product_id, ln(l.price_subtotal / l.qty) AS x, ln(l.qty) AS y
    FROM pos_order_line l JOIN product_product p ON p.id = l.product_id
    WHERE l.qty > 0 AND l.price_subtotal > 0 AND p.categ_name IS NOT NULL
), centred AS (
    SELECT country, category, product_id, x - avg(x) OVER product AS x, y - avg(y) OVER product AS y
    FROM lines
    WINDOW product AS (PARTITION BY country, product_id)
)
SELECT country, category, count(*) AS line_count, count(DISTINCT product_id) AS products,
       if(sum(x * x) < 0.001, NULL, round(sum(x * y) / sum(x * x), 6)) AS elasticity
FROM centred
GROUP BY ALL
