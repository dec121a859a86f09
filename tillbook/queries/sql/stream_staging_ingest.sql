-- uses: refresh_lines as invoice_lines, staging_clean
-- When all lines come in one batch, the first in workbook order stands for its copies.
SELECT source_line_id, invoice_no, stock_code, description, quantity, invoice_timestamp, unit_price,
       customer_id, country, line_revenue, record_status
FROM staging_clean
