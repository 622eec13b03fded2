WITH days AS (
    SELECT l.country, (o.create_date - INTERVAL 5 HOUR)::DATE AS day, sum(coalesce(l.price_subtotal, 0)) AS sales
    FROM pos_order_line l JOIN pos_order o ON o.id = l.order_id
    WHERE l.country IN ('BO', 'GT') AND o.state = 'invoiced' AND o.create_date IS NOT NULL
    GROUP BY ALL
), feed AS (
    SELECT left(currency, 2) AS country, rate_date, TRY_CAST(payload AS JSON) -> ('$.rates.' || currency) AS quote
    FROM (SELECT *, unnest(['BOB', 'GTQ']) AS currency FROM fx_rate)
    WHERE origin = 'feed' AND currency_id = 2
      AND json_type(quote) IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND TRY_CAST(quote AS DOUBLE) > 0
), converted AS (
    SELECT d.*, round(if(d.country = 'GT', sales * round(t.rate, 4), sales / 11.30)::DECIMAL(38, 9), 2) AS reported,
           round((sales / f.quote::DOUBLE)::DECIMAL(38, 9), 2) AS market, reported + market IS NOT NULL AS rated
    FROM days d
    ASOF LEFT JOIN feed f ON f.country = d.country AND f.rate_date <= d.day + 1
    ASOF LEFT JOIN (FROM fx_rate WHERE origin = 'table' AND currency_id = 2) t ON t.rate_date <= d.day + 1
)
SELECT country, date_trunc('month', day)::DATE AS month, count(*) FILTER (NOT rated) AS unrated_days,
       sum(if(rated, sales, 0))::DECIMAL(18, 2) AS sales, sum(if(rated, reported, 0))::DECIMAL(18, 2) AS reported_usd,
       sum(if(rated, market, 0))::DECIMAL(18, 2) AS feed_usd,
       ((reported_usd - feed_usd) * 100 / nullif(feed_usd, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS gap_percent
FROM converted
GROUP BY country, month
