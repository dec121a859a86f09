SELECT back.source_line_id, back.record_status, back.customer_id, back.stock_code,
       back.invoice_timestamp, sale.source_line_id AS sale_line_id,
       sale.invoice_timestamp AS sale_timestamp,
       (back.invoice_timestamp::DATE - sale.invoice_timestamp::DATE)::INT AS days_since_sale
FROM (
    SELECT *, row_number() OVER () AS reversal
    FROM stored_staging
    WHERE record_status IN ('CANCELLATION', 'RETURN')
) back
LEFT JOIN (FROM stored_staging WHERE record_status = 'SALE') sale
    ON sale.customer_id = back.customer_id AND sale.stock_code = back.stock_code
   AND sale.invoice_timestamp <= back.invoice_timestamp
QUALIFY row_number() OVER (
    PARTITION BY reversal ORDER BY sale.invoice_timestamp DESC, sale.source_line_id DESC
) = 1
