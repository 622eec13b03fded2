WITH stores AS (
    SELECT l.country, s.config_name AS store, count(*) AS line_count,
           sum(coalesce(l.price_subtotal, 0))::DECIMAL(18, 2) AS sales
    FROM pos_order_line l
    JOIN pos_order o ON o.id = l.order_id
    JOIN pos_session s ON s.id = o.session_id AND s.config_name IS NOT NULL
    GROUP BY ALL
), labels AS (
    SELECT *, upper(store) AS upper_label,
           array_to_string([upper(run[1]) || run[2:]
                            FOR run IN regexp_extract_all(lower(store), '[\pL\pN]+|[^\pL\pN]*')], '') AS title_label,
           regexp_replace(trim(translate(upper(store), 'ÁÉÍÓÚÜ', 'AEIOUU'), ' '), ' +', ' ', 'g') AS match_key
    FROM stores
)
SELECT *, count(*) OVER (PARTITION BY country, match_key) AS variants,
       first_value(store) OVER (PARTITION BY country, match_key ORDER BY line_count DESC, store) AS preferred
FROM labels
