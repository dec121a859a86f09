SELECT count(*) AS row_count,
       coalesce(sum(('0x' || sha256(encoded)[:15])::BIGINT), 0)::DECIMAL(38, 0) AS fingerprint
FROM (
    SELECT array_to_string([
        coalesce(strlen(cell) || ':' || cell, '-')
        FOR cell IN
        [invoice, stockcode, description, quantity, invoicedate, price, customer_id, country]
    ], '') AS encoded
    FROM invoice_lines
)
