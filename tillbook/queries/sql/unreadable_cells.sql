-- uses: typed_lines
SELECT key AS column_name, value AS cell, count(*) AS line_count,
       first(source_sheet || ':' || source_row_number
             ORDER BY sheet_no, source_sheet, source_row_number) AS first_line_id
FROM (
    SELECT sheet_no, source_sheet, source_row_number, unnest(map_entries(MAP {
        'quantity': if(typed.quantity IS NULL, raw.quantity, NULL),
        'unit_price': if(unit_price IS NULL, price, NULL),
        'invoice_timestamp': if(invoice_timestamp IS NULL, invoicedate, NULL)
    }), max_depth := 2)
    FROM invoice_lines raw
    JOIN typed_lines typed USING (sheet_no, source_sheet, source_row_number)
)
WHERE value IS NOT NULL
GROUP BY key, value
