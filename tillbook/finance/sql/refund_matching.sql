-- The running total of quantities is the height of a stack. A refund takes from a sale the part of the sale's stretch
-- that the height has not fallen below since, and that the refund itself falls through.
WITH lines AS (
    SELECT DISTINCT l.id, l.country, s.config_name AS store, l.product_id, l.create_date, l.qty,
           coalesce(l.price_subtotal, 0) AS price, (l.create_date - INTERVAL 5 HOUR)::DATE AS day
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id AND (o.state = 'invoiced' OR l.country IN ('MX', 'SV'))
    JOIN pos_session s ON s.id = o.session_id AND s.config_name IS NOT NULL
    WHERE l.create_date IS NOT NULL AND l.product_id IS NOT NULL AND l.qty <> 0
), stacked AS MATERIALIZED (
    SELECT *, row_number() OVER item AS place, sum(qty) OVER item AS height
    FROM lines
    WINDOW item AS (PARTITION BY country, store, product_id ORDER BY create_date, id)
), taken AS MATERIALIZED (
    SELECT r.id AS refund_id, s.id AS sale_id, s.day AS sale_date,
           min(s.height) OVER (PARTITION BY r.id ORDER BY s.place DESC) - greatest(s.height - s.qty, r.height) AS units
    FROM stacked r JOIN stacked s USING (country, store, product_id)
    WHERE r.qty < 0 AND s.place < r.place
    QUALIFY units > 0
), parts AS (
    FROM taken
    UNION ALL
    SELECT id, NULL, NULL, -qty - coalesce((SELECT sum(units) FROM taken WHERE refund_id = id), 0) FROM stacked
)
SELECT refund_id, sale_id, country, store, product_id, day AS refund_date, sale_date, units::DECIMAL(18, 4) AS units,
       (sign(price) * ((2 * abs(price * 100)::HUGEINT * (units * 10000)::HUGEINT + (-qty * 10000)::HUGEINT)
           // (2 * (-qty * 10000)::HUGEINT))::DECIMAL(20) * 0.01)::DECIMAL(18, 2) AS amount
FROM parts JOIN stacked ON id = refund_id
WHERE units > 0
