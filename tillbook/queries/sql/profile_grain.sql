-- uses: profiled_lines
SELECT count(DISTINCT invoice) FILTER (on_invoice > 1) AS invoices_with_multiple_lines,
       count(DISTINCT (invoice, product)) FILTER (of_product > 1)
           AS invoice_product_pairs_with_multiple_lines,
       count(*) FILTER (of_product > 1) AS rows_in_repeated_invoice_product_pairs
FROM (
    SELECT invoice, product, count(invoice) OVER (PARTITION BY invoice) AS on_invoice,
           count(invoice || product) OVER (PARTITION BY invoice, product) AS of_product
    FROM profiled_lines
)
