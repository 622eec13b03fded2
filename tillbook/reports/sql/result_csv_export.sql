SELECT document_date, store_name, store_departament, sum(coalesce(total_price, 0))::DECIMAL(18, 2) AS sales,
       sum(coalesce(total_quantity, 0))::DECIMAL(18, 4) AS units, count(DISTINCT number) AS invoices
FROM flat_invoice
GROUP BY ALL
