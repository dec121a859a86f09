SELECT coalesce(sum(copies), 0)::BIGINT AS exact_duplicate_rows_including_first,
       coalesce(sum(copies - 1), 0)::BIGINT AS exact_duplicate_extra_rows
FROM (
    SELECT count(*) AS copies
    FROM invoice_lines
    GROUP BY invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
)
WHERE copies > 1
