WITH active AS (
    SELECT DISTINCT o.country, s.config_name AS store, (o.create_date - INTERVAL 5 HOUR)::DATE AS day
    FROM pos_order o JOIN pos_session s ON s.id = o.session_id
    WHERE o.create_date IS NOT NULL AND s.config_name IS NOT NULL
), expected AS (
    SELECT country, store, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT country, store, min(day) AS first_day, max(max(day)) OVER (PARTITION BY country) AS last_day
          FROM active GROUP BY country, store)
), silent AS (
    SELECT *, day - row_number() OVER (PARTITION BY country, store ORDER BY day)::INT AS stretch,
           EXISTS (FROM active a WHERE a.country = e.country AND a.day = e.day) AS trading
    FROM expected e ANTI JOIN active USING (country, store, day)
)
SELECT country, store, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS silent_days,
       (count(*) FILTER (trading))::INT AS trading_days,
       max(day) = (SELECT max(day) FROM active a WHERE a.country = s.country) AS ongoing
FROM silent s
GROUP BY country, store, stretch
HAVING count(*) >= 2
