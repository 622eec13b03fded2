WITH printed AS (
    SELECT 'PE' AS country, number AS doc, document_date AS sale_date, [gross_text, discount_text] AS texts
    FROM flat_invoice
    UNION ALL
    SELECT 'VE', id::VARCHAR, f_fecha, [gross_text, discount_text] FROM branch_movement
), bare AS (
    SELECT * REPLACE ([regexp_replace(trim(t, ' '), '%$', '') FOR t IN texts] AS texts) FROM printed
), plain AS (
    SELECT * REPLACE (
        [if(country = 'PE', replace(t, ',', ''), replace(replace(t, '.', ''), ',', '.')) FOR t IN texts] AS texts
    )
    FROM bare
), parsed AS (
    SELECT *, [if(regexp_full_match(t, '-?[0-9]{1,15}(\.[0-9]+)?'), t, NULL)::DECIMAL(18, 2) FOR t IN texts] AS numbers
    FROM plain
)
SELECT country, doc, sale_date, coalesce(numbers[1], 0) AS gross, numbers[1] IS NOT NULL AS gross_ok,
       coalesce(numbers[2], 0) AS discount, numbers[2] IS NOT NULL AS discount_ok
FROM parsed
