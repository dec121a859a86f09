-- uses: typed_lines
SELECT source_sheet, source_row_number, invoice_no, stock_code, description, customer_id, country
FROM typed_lines
