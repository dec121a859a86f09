-- uses: typed_lines
-- Every raw line, copies too, with its flags, its status and its place among its copies.
SELECT *,
       source_sheet || ':' || source_row_number AS source_line_id,
       (invoice_no LIKE 'C%') IS TRUE AS cancellation_flag,
       (quantity < 0) IS TRUE AS return_flag,
       (quantity > 0 AND quantity = floor(quantity)) IS NOT TRUE AS invalid_quantity_flag,
       (unit_price > 0) IS NOT TRUE AS invalid_price_flag,
       (invoice_no || stock_code || invoice_timestamp || country) IS NULL AS missing_required_flag,
       customer_id IS NULL AS customer_missing_flag,
       description IS NULL AS description_missing_flag,
       CASE WHEN cancellation_flag THEN 'CANCELLATION'
            WHEN return_flag THEN 'RETURN'
            WHEN missing_required_flag THEN 'MISSING_REQUIRED'
            WHEN invalid_quantity_flag THEN 'INVALID_QUANTITY'
            WHEN invalid_price_flag THEN 'INVALID_PRICE'
            ELSE 'SALE'
       END AS record_status,
       row_number() OVER (copies ORDER BY sheet_no, source_sheet, source_row_number) AS copy_no,
       count(*) OVER copies - 1 AS duplicates_removed
FROM typed_lines
WINDOW copies AS (
    PARTITION BY invoice_no, stock_code, description, quantity, invoice_timestamp, unit_price,
                 customer_id, country
)
