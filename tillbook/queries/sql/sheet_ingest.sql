-- uses: sheet_data_lines
SELECT sheet_no, source_sheet, source_row_number,
       source_sheet || ':' || source_row_number AS source_line_id,
       cells['Invoice'] AS invoice_no, cells['StockCode'] AS stock_code,
       cells['Description'] AS description, cells['Quantity'] AS quantity,
       cells['InvoiceDate'] AS invoice_timestamp, cells['Price'] AS unit_price,
       cells['Customer ID'] AS customer_id, cells['Country'] AS country
FROM (
    SELECT *, map(names, [
        nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
    ]) AS cells
    FROM sheet_data_lines
    WHERE is_good
)
