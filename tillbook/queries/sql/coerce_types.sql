-- uses: typed_lines
SELECT source_sheet, source_row_number, quantity, unit_price, invoice_timestamp FROM typed_lines
