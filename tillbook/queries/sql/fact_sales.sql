-- uses: valid_sales, dim_customer, dim_product, dim_location
SELECT source_line_id AS sales_line_id, invoice_no, invoice_timestamp,
       strftime(sale_date, '%Y%m%d')::BIGINT AS date_key, coalesce(customer_key, 0) AS customer_key,
       product_key, location_key, quantity, unit_price, line_revenue AS revenue
FROM valid_sales
JOIN dim_product USING (stock_code)
JOIN dim_location USING (country)
LEFT JOIN dim_customer USING (customer_id)
