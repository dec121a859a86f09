-- uses: refresh_lines as invoice_lines, valid_sales
SELECT customer_id, count(DISTINCT invoice_no) AS orders, sum(line_revenue) AS revenue,
       min(invoice_timestamp) AS first_sale, max(invoice_timestamp) AS last_sale,
       orders > 1 AS is_repeat,
       customer_id NOT IN (SELECT customer_id FROM stored_customers) AS is_new
FROM valid_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
