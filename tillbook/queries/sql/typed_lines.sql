-- uses: trimmed_lines, cell_readings
-- DuckDB's upper() maps one letter to one, so the sharp s is spelled out first.
SELECT sheet_no, source_sheet, source_row_number,
       nullif(upper(replace(regexp_replace(invoice, '\.0+$', ''), 'ß', 'ss')), '') AS invoice_no,
       nullif(upper(replace(regexp_replace(stockcode, '\.0+$', ''), 'ß', 'ss')), '') AS stock_code,
       nullif(upper(replace(regexp_replace(description, '[\t-\r\x{85}\pZ]+', ' ', 'g'),
                            'ß', 'ss')), '') AS description,
       q.number AS quantity,
       t.moment AS invoice_timestamp,
       p.number AS unit_price,
       nullif(regexp_replace(customer_id, '\.0+$', ''), '') AS customer_id,
       nullif(regexp_replace(country, '[\t-\r\x{85}\pZ]+', ' ', 'g'), '') AS country
FROM trimmed_lines line
LEFT JOIN cell_readings q ON q.cell = line.quantity
LEFT JOIN cell_readings p ON p.cell = line.price
LEFT JOIN cell_readings t ON t.cell = line.invoicedate
