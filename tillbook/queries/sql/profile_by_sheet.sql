-- uses: typed_lines
SELECT source_sheet AS sheet_name, count(*) AS row_count, 8 AS column_count,
       min(invoice_timestamp) AS date_min, max(invoice_timestamp) AS date_max
FROM typed_lines
GROUP BY source_sheet
