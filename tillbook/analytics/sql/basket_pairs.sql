WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM pos_order_line
          WHERE qty > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, together * (SELECT count(DISTINCT order_id) FROM items) / (baskets_a * baskets_b) AS lift
FROM pairs
