-- uses: judged_lines
SELECT source_sheet, original_sheet, count(*) AS copied_lines
FROM (
    SELECT *, first_value(source_sheet) OVER (
        PARTITION BY invoice_no, stock_code, description, quantity, invoice_timestamp, unit_price,
                     customer_id, country
        ORDER BY copy_no
    ) AS original_sheet
    FROM judged_lines
)
WHERE copy_no > 1
GROUP BY source_sheet, original_sheet
