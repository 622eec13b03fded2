WITH user_days AS (
    SELECT (create_date - INTERVAL 5 HOUR)::DATE + 1 AS run_date, create_uid AS user_id,
           sum(coalesce(price_subtotal, 0)) AS sales
    FROM sale_order_line
    WHERE invoice_status = 'invoiced' AND create_date IS NOT NULL
    GROUP BY ALL
), kinds AS (
    SELECT d.*, round(r.rate, 4) AS global_rate, r.rate_date IS NOT NULL AND EXISTS (
               FROM (SELECT *, unnest(entry_lines) AS line FROM journal_entry) j
               WHERE j.country = 'GT' AND j.create_uid = d.user_id AND j.ref_date::DATE = d.run_date
                 AND line.account = '23'
           ) AS own
    FROM user_days d
    ASOF LEFT JOIN (FROM fx_rate WHERE origin = 'table' AND currency_id = 2) r ON r.rate_date <= d.run_date
)
SELECT run_date, user_id, sales::DECIMAL(18, 2) AS sales, if(own, 'user', 'global') AS rate_kind,
       if(own, coalesce(global_rate, 0), global_rate)::DECIMAL(18, 4) AS rate,
       (sales * rate)::DECIMAL(18, 2) AS sales_usd
FROM kinds
