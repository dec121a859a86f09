-- uses: judged_lines
SELECT source_line_id, source_sheet, source_row_number, invoice_no, stock_code,
       coalesce(description, '[NO DESCRIPTION]') AS description,
       if(abs(line.quantity % 2) = 0.5, trunc(line.quantity), round(line.quantity))::BIGINT
           AS quantity,
       invoice_timestamp, unit_price, customer_id, country,
       try_cast(round(line.quantity::DECIMAL(19, 4) * unit_price, 4) AS DECIMAL(20, 4))
           AS line_revenue,
       COLUMNS('_flag$'), record_status
FROM judged_lines line
WHERE copy_no = 1
