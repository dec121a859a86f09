-- uses: typed_lines
SELECT count(*) - count(quantity) AS quantity_missing_or_non_numeric,
       count(*) FILTER (quantity = 0) AS quantity_zero,
       count(*) FILTER (quantity < 0) AS quantity_negative,
       count(*) - count(unit_price) AS price_missing_or_non_numeric,
       count(*) FILTER (unit_price = 0) AS price_zero,
       count(*) FILTER (unit_price < 0) AS price_negative,
       count(*) - count(invoice_timestamp) AS invalid_dates
FROM typed_lines
