SELECT * REPLACE (round(revenue, 2) AS revenue)
FROM (
    SELECT stock_code, product_description, sum(revenue) AS revenue, sum(quantity)::BIGINT AS units,
           count(DISTINCT invoice_no) AS orders,
           dense_rank() OVER (ORDER BY -sum(revenue)) AS revenue_rank
    FROM stored_fact
    JOIN stored_products USING (product_key)
    GROUP BY stock_code, product_description
)
WHERE revenue_rank <= 25
