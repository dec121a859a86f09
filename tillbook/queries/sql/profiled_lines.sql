-- uses: trimmed_lines, typed_lines
-- The raw lines as the profile reads them.
SELECT source_sheet, upper(replace(raw.invoice, 'ß', 'ss')) AS invoice,
       upper(replace(raw.stockcode, 'ß', 'ss')) AS product, raw.customer_id, raw.country,
       typed.quantity, typed.unit_price, typed.invoice_timestamp
FROM trimmed_lines raw
JOIN typed_lines typed USING (source_sheet, source_row_number)
