-- uses: refresh_lines as invoice_lines, staging_clean
-- The cleaned refresh lines, with what a merge does with each.
SELECT *, invoice_timestamp::DATE AS sale_date,
       CASE WHEN source_line_id IN (SELECT source_line_id FROM stored_staging) THEN 'ALREADY_LOADED'
            WHEN EXISTS (
                FROM stored_staging s
                WHERE (s.invoice_no, s.stock_code, s.description, s.quantity, s.invoice_timestamp,
                       s.unit_price, s.customer_id, s.country)
                      IS NOT DISTINCT FROM
                      (n.invoice_no, n.stock_code, n.description, n.quantity, n.invoice_timestamp,
                       n.unit_price, n.customer_id, n.country)
            ) THEN 'DUPLICATE'
            ELSE 'INSERTED'
       END AS action
FROM staging_clean n
