-- uses: sliced_sales
SELECT slicer_id, stock_code, product_description, sum(revenue) AS total_revenue,
       dense_rank() OVER (PARTITION BY slicer_id ORDER BY total_revenue DESC) AS revenue_rank
FROM sliced_sales
JOIN stored_products USING (product_key)
GROUP BY slicer_id, stock_code, product_description
QUALIFY revenue_rank <= 10
