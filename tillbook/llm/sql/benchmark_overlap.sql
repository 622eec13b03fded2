WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT number, is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT CAST(id AS varchar) AS item_id, len(run) AS size, array_to_string(run, ' ') AS passage
    FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), passages AS (
    SELECT number, place, size, array_to_string(run[:size], ' ') AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM runs WHERE NOT is_item)
), hits AS (
    SELECT number, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT number, item_id, unnest(range(place, place + size)) AS hit
          FROM passages JOIN windows USING (size, passage))
    GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (number)
WHERE NOT is_item
