-- Amounts are in cents and units in ten-thousandths, so that every rounding is exact.
WITH products AS MATERIALIZED (
    SELECT l.country, s.config_name AS store, l.product_id,
           date_trunc('month', if(l.country IN ('HN', 'GT'), o.create_date, l.create_date) - INTERVAL 5 HOUR)::DATE AS month,
           (sum(coalesce(l.price_subtotal, 0)) * 100)::HUGEINT AS cents,
           (sum(if(CASE l.country
                       WHEN 'GT' THEN p.categ_name IN ('Cupones', 'PROMOCION', 'CERTIFICADOS CLUB BI',
                           'TARJETAS DE REGALO', 'TARJETAS MERCADERO')
                       WHEN 'HN' THEN regexp_matches(p.categ_name,
                           '^BOLSA$|B-REGALO / SUMINISTROS|CUPON|GIFTCARDS|PROMOCIONES')
                       WHEN 'MX' THEN p.categ_name IN ('Cupones', 'PROMOCIONES', 'SERVICIOS / CERTIFICADOS CLUB BI',
                           'TARJETAS DE REGALO')
                   END, 0, coalesce(l.qty, 0))) * 10000)::HUGEINT AS parts
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id AND (o.state = 'invoiced' OR l.country IN ('MX', 'SV'))
    JOIN pos_session s ON s.id = o.session_id AND s.config_name IS NOT NULL
    LEFT JOIN product_product p ON p.id = l.product_id
    GROUP BY ALL
    HAVING month IS NOT NULL
), earlier AS (
    SELECT * REPLACE ((month + INTERVAL 12 MONTH)::DATE AS month) FROM products
), paired AS (
    SELECT country, month, store, sum(s) AS s, sum(q) AS q, sum(s0) AS s0, sum(q0) AS q0,
           CASE WHEN product_id IS NULL THEN 'other' WHEN sum(q) > 0 AND sum(q0) > 0 THEN 'both'
                WHEN sum(q) > 0 THEN 'new' WHEN sum(q0) > 0 THEN 'lost' ELSE 'other' END AS kind
    FROM (SELECT *, cents AS s, parts AS q, 0 AS s0, 0 AS q0 FROM products
          UNION ALL SELECT *, 0, 0, cents, parts FROM earlier)
    SEMI JOIN (SELECT country, month FROM products INTERSECT SELECT country, month FROM earlier) USING (country, month)
    GROUP BY country, month, store, product_id
), stores AS (
    SELECT country, month, store, sum(s) AS now, sum(s0) AS before,
           sum(if(kind = 'both', sign(s * q0 - q * s0) * ((2 * abs(s * q0 - q * s0) + q0) // (2 * q0)), 0)) AS price,
           sum(if(kind = 'both', q - q0, 0)) * sum(if(kind = 'both', s0, 0)) AS worth,
           greatest(sum(if(kind = 'both', q0, 0)), 1) AS base,
           sign(worth) * ((2 * abs(worth) + base) // (2 * base)) AS volume,
           sum(if(kind = 'new', s - s0, 0)) AS gained, sum(if(kind = 'lost', s - s0, 0)) AS lost,
           sum(if(kind = 'other', s - s0, 0)) AS other
    FROM paired
    GROUP BY country, month, store
)
SELECT country, month, store,
       (COLUMNS(* EXCLUDE (country, month, store))::DECIMAL(20) * 0.01)::DECIMAL(18, 2)
FROM (SELECT country, month, store, now AS sales, before AS sales_ly, price AS price_effect, volume AS volume_effect,
             now - before - price - volume - gained - lost - other AS mix_effect, gained AS new_effect,
             lost AS lost_effect, other AS other_effect
      FROM stores)
