SELECT * REPLACE (round(revenue, 2) AS revenue)
FROM (
    SELECT customer_id, sum(revenue) AS revenue, count(DISTINCT invoice_no) AS orders,
           sum(quantity)::BIGINT AS units,
           dense_rank() OVER (ORDER BY -sum(revenue)) AS revenue_rank
    FROM stored_fact
    JOIN (FROM stored_customers WHERE customer_key != 0) USING (customer_key)
    GROUP BY customer_id
)
WHERE revenue_rank <= 25
