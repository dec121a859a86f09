-- uses: sliced_sales
SELECT slicer_id, customer_id, sum(revenue) AS total_revenue,
       dense_rank() OVER (PARTITION BY slicer_id ORDER BY total_revenue DESC) AS revenue_rank
FROM sliced_sales
JOIN stored_customers USING (customer_key)
WHERE customer_key != 0
GROUP BY slicer_id, customer_id
QUALIFY revenue_rank <= 10
