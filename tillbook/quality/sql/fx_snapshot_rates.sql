WITH feed AS (
    SELECT rate_date, TRY_CAST(payload AS JSON) -> '$.rates' AS rates
    FROM fx_rate WHERE origin = 'feed' AND currency_id = 2
), grid AS (
    SELECT rate_date, unnest(['BOB', 'CRC', 'GTQ', 'HNL', 'MXN', 'PEN', 'VES']) AS currency
    FROM (SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date FROM feed)
), quotes AS (
    SELECT g.rate_date, currency, rates -> ('$.' || currency) AS quote,
           CASE WHEN f.rate_date IS NULL THEN 'no_feed'
                WHEN json_type(rates) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
                WHEN coalesce(json_type(quote), 'NULL') = 'NULL' THEN 'missing'
                WHEN json_type(quote) IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND TRY_CAST(quote AS DOUBLE) > 0 THEN 'ok'
                ELSE 'invalid' END AS status,
           if(status = 'ok', quote::VARCHAR, NULL)::DECIMAL(18, 8) AS rate
    FROM grid g LEFT JOIN feed f ON f.rate_date = g.rate_date
)
SELECT q.rate_date, q.currency, q.status, q.rate, good.rate AS effective_rate, good.rate_date AS effective_date
FROM quotes q
ASOF LEFT JOIN (FROM quotes WHERE status = 'ok') good ON good.currency = q.currency AND good.rate_date <= q.rate_date
