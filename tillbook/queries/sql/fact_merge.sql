-- uses: new_sales, dim_customer_upsert, dim_product_upsert, extended_locations
SELECT source_line_id AS sales_line_id, invoice_no, invoice_timestamp,
       strftime(sale_date, '%Y%m%d')::BIGINT AS date_key,
       (SELECT coalesce(min(customer_key), 0) FROM dim_customer_upsert
        WHERE customer_id = sale.customer_id) AS customer_key,
       (SELECT min(product_key) FROM dim_product_upsert WHERE stock_code = sale.stock_code)
           AS product_key,
       (SELECT min(location_key) FROM extended_locations WHERE country = sale.country)
           AS location_key,
       quantity, unit_price, line_revenue AS revenue
FROM new_sales sale
WHERE source_line_id NOT IN (SELECT sales_line_id FROM stored_fact)
