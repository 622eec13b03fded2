WITH RECURSIVE items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM pos_order_line
          WHERE qty > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
), links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM pairs WHERE together * 50 >= baskets_a + baskets_b - together
), reached(product_id, origin) AS (
    SELECT product_id, product_id FROM links GROUP BY product_id HAVING product_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (product_id) WHERE other > origin
)
SELECT product_id, links, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS links FROM links GROUP BY ALL) USING (product_id)
