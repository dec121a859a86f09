-- uses: refresh_lines as invoice_lines, judged_lines
SELECT source_sheet, count(*) AS row_count,
       count(*) FILTER (record_status = 'SALE') AS sales,
       count(*) FILTER (record_status = 'CANCELLATION') AS cancellations,
       count(*) FILTER (record_status = 'RETURN') AS returns,
       count(*) FILTER (record_status = 'MISSING_REQUIRED') AS missing_required,
       count(*) FILTER (record_status = 'INVALID_QUANTITY') AS invalid_quantity,
       count(*) FILTER (record_status = 'INVALID_PRICE') AS invalid_price,
       count(*) - count(invoice_timestamp) AS invalid_dates, invalid_dates > 0 AS blocks_build
FROM judged_lines
GROUP BY source_sheet
