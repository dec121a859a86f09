SELECT column_name, lines - filled AS missing_count,
       (lines - filled) / nullif(lines, 0) AS missing_pct
FROM (
    UNPIVOT (
        SELECT count(*) AS lines, count(invoice) AS invoice_no, count(stockcode) AS stock_code,
               count(description) AS description, count(quantity) AS quantity,
               count(invoicedate) AS invoice_timestamp, count(price) AS unit_price,
               count(customer_id) AS customer_id, count(country) AS country
        FROM invoice_lines
    ) ON COLUMNS(* EXCLUDE lines) INTO NAME column_name VALUE filled
)
