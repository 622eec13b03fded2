WITH staged AS (
    SELECT stage,
           date_trunc('month', if(stage < 5, date_order, create_date) - INTERVAL 5 HOUR)::DATE AS month,
           upper(CASE WHEN stage < 6 THEN seller.bussiness_units
                      WHEN contains(clerk.name_large, 'Canal Moderno') THEN 'Canal Moderno'
                      ELSE clerk.name_large END) AS store,
           (coalesce(if(stage < 3, untaxed_amount_invoiced, price_subtotal), 0) * 100)::HUGEINT AS cents,
           (if(stage < 4 AND x_studio_moneda = 'USD', currency_rate, 1)::DECIMAL(28, 8) * 100000000)::HUGEINT AS rate
    FROM (SELECT *, unnest(range(7)) AS stage FROM sale_order_line) l
    LEFT JOIN product_product p ON p.id = l.product_id
    LEFT JOIN res_users seller ON seller.id = l.order_uid
    LEFT JOIN res_users clerk ON clerk.id = l.create_uid
    WHERE if(stage < 2, state IN ('sale', 'done'), invoice_status = 'invoiced') AND (stage > 0 OR categ_name IS NOT NULL)
), converted AS (
    SELECT *, sign(cents) * sign(rate) * ((2000000000000 * abs(cents) + abs(rate)) // nullif(2 * abs(rate), 0)) AS micros,
           coalesce(micros, 0)::DECIMAL(30, 0) * 0.000001 AS sales
    FROM staged
), totals AS (
    SELECT month, store, round(sum(if(stage = 0, sales, 0)), 2) AS s0, round(sum(if(stage = 1, sales, 0)), 2) AS s1,
           round(sum(if(stage = 2, sales, 0)), 2) AS s2, round(sum(if(stage = 3, sales, 0)), 2) AS s3,
           round(sum(if(stage = 4, sales, 0)), 2) AS s4, round(sum(if(stage = 5, sales, 0)), 2) AS s5,
           round(sum(if(stage = 6, sales, 0)), 2) AS s6
    FROM converted
    GROUP BY ALL
)
SELECT month, store, s0::DECIMAL(18, 2) AS confirmed_sales, (s1 - s0)::DECIMAL(18, 2) AS category_effect,
       (s2 - s1)::DECIMAL(18, 2) AS status_effect, (s3 - s2)::DECIMAL(18, 2) AS amount_effect,
       (s4 - s3)::DECIMAL(18, 2) AS currency_effect, (s5 - s4)::DECIMAL(18, 2) AS date_effect,
       (s6 - s5)::DECIMAL(18, 2) AS store_effect, s6::DECIMAL(18, 2) AS invoiced_sales
FROM totals
