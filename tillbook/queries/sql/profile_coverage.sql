-- uses: profiled_lines
SELECT min(invoice_timestamp) AS date_min, max(invoice_timestamp) AS date_max,
       count(DISTINCT invoice) AS unique_invoices, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product) AS unique_products, count(DISTINCT country) AS unique_countries
FROM profiled_lines
