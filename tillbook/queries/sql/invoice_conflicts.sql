SELECT invoice_no, count(DISTINCT customer_key) > 1 AS several_customers,
       count(DISTINCT location_key) > 1 AS several_locations,
       count(DISTINCT invoice_timestamp::DATE) > 1 AS several_days,
       count(*) AS sales_lines, sum(revenue) AS revenue
FROM stored_fact
GROUP BY invoice_no
HAVING several_customers OR several_locations OR several_days
