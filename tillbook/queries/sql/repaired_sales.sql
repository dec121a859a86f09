SELECT * REPLACE ((quantity * unit_price)::DECIMAL(20, 4) AS line_revenue),
       invoice_timestamp::DATE AS sale_date
FROM (
    FROM (
        FROM (SELECT DISTINCT * FROM stored_staging)
        QUALIFY count(*) OVER (PARTITION BY source_line_id) = 1
    )
    WHERE invoice_timestamp IS NOT NULL
    QUALIFY source_line_id = min(source_line_id) OVER (
        PARTITION BY invoice_no, stock_code, description, quantity, invoice_timestamp, unit_price,
                     customer_id, country
    )
)
WHERE NOT (cancellation_flag OR return_flag OR missing_required_flag OR invalid_quantity_flag
           OR invalid_price_flag)
  AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
  AND stock_code IS NOT NULL AND country IS NOT NULL
