-- uses: trimmed_lines, cell_readings
SELECT source_sheet, column_name, count(cell) AS filled_cells, count(number) AS number_cells,
       count(*) FILTER (number % 1 = 0) AS integer_cells, count(moment) AS timestamp_cells,
       CASE filled_cells
           WHEN 0 THEN 'empty'
           WHEN integer_cells THEN 'integer'
           WHEN number_cells THEN 'number'
           WHEN timestamp_cells THEN 'timestamp'
           ELSE 'text'
       END AS kind
FROM (
    FROM trimmed_lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
    ))
)
LEFT JOIN cell_readings USING (cell)
GROUP BY source_sheet, column_name
