WITH amounts AS (
    SELECT 'PE' AS country, document_date AS sale_date, store_name AS store, total_price AS amount,
           total_quantity AS quantity
    FROM flat_invoice
    UNION ALL
    SELECT 'VE', f_fecha, c_localidad, total, cantidad FROM branch_movement WHERE c_concepto = 'VEN'
), days AS (
    SELECT country, sale_date, store, sum(coalesce(amount, 0)) AS sales, sum(coalesce(quantity, 0)) AS units
    FROM amounts WHERE sale_date IS NOT NULL GROUP BY ALL
), plain AS (
    SELECT country, sale_date, store,
           [if(country = 'PE', sales::VARCHAR, round(sales)::VARCHAR),
            rtrim(rtrim(round(units, 3)::VARCHAR, '0'), '.'),
            (sales * 100 / nullif(sum(sales) OVER (PARTITION BY country, sale_date), 0))
                ::DECIMAL(38, 9)::DECIMAL(18, 2) || '%'] AS numbers
    FROM days
), styled AS (
    SELECT *,
           [translate(regexp_extract(n, '^-?') || format('{:,}', regexp_extract(n, '\d+')::BIGINT)
                      || regexp_extract(n, '\..*'), ',.', if(country = 'VE', '.,', ',.'))
            FOR n IN numbers] AS texts
    FROM plain
)
SELECT country, sale_date, store, texts[1] AS sales_text, texts[2] AS units_text, coalesce(texts[3], '') AS share_text
FROM styled
