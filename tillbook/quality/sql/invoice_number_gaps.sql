WITH counters AS (
    SELECT split_part(number, '-', 1) AS series, split_part(number, '-', 2)::BIGINT AS counter,
           min(document_date) AS first_date, max(document_date) AS last_date
    FROM flat_invoice
    WHERE regexp_full_match(number, '[A-Za-z0-9]+-[0-9]{1,18}')
    GROUP BY ALL
)
SELECT series, counter + 1 AS first_missing, lead(counter) OVER w - 1 AS last_missing,
       lead(counter) OVER w - counter - 1 AS missing, last_date AS date_before, lead(first_date) OVER w AS date_after
FROM counters
WINDOW w AS (PARTITION BY series ORDER BY counter)
QUALIFY missing > 0
