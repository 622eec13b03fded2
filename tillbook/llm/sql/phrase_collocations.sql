WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3]) AS size FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, size, phrase, count(*) AS f
    FROM (SELECT lang, size,
                 unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
          FROM split)
    GROUP BY ALL
), cuts AS MATERIALIZED (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM counts WHERE f >= 10)
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r,
           (1000000::HUGEINT * a * a // (heads.f::HUGEINT * rests.f))::BIGINT AS score
    FROM cuts
    JOIN counts heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN counts rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), inside AS (
    SELECT lang, part AS phrase, max(a) AS longer FROM (SELECT lang, a, unnest([head, rest]) AS part FROM cuts) GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
LEFT JOIN inside USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 50 * a
QUALIFY rank <= 2000
