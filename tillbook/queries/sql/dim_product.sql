-- uses: valid_sales
SELECT row_number() OVER (ORDER BY stock_code) AS product_key, stock_code,
       last(description ORDER BY invoice_timestamp, source_sheet, source_row_number)
           AS product_description,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM valid_sales
GROUP BY stock_code
