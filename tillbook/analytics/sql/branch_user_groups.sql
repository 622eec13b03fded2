WITH RECURSIVE listings AS (
    SELECT DISTINCT * FROM (SELECT id, country, unnest(branches) AS branch FROM res_users)
    WHERE branch <> 'CANAL MODERNO'
), reached(country, branch, other) AS (
    SELECT country, branch, branch FROM listings
    UNION
    SELECT r.country, r.branch, b.branch
    FROM reached r
    JOIN listings a ON a.country = r.country AND a.branch = r.other
    JOIN listings b ON b.id = a.id
), members AS (
    SELECT country, branch, min(other) AS group_name, count(*) AS group_branches FROM reached GROUP BY ALL
), user_sales AS (
    SELECT l.create_uid AS id, sum(l.price_subtotal) AS sales
    FROM pos_order_line l JOIN pos_order o ON o.id = l.order_id AND o.state = 'invoiced'
    GROUP BY ALL
), totals AS (
    SELECT country, group_name, count(*) AS group_users, coalesce(sum(sales), 0)::DECIMAL(18, 2) AS group_sales
    FROM (SELECT DISTINCT country, group_name, id FROM members JOIN listings USING (country, branch))
    LEFT JOIN user_sales USING (id)
    GROUP BY ALL
)
SELECT country, branch, group_name, group_branches, group_users, group_sales
FROM members JOIN totals USING (country, group_name)
