-- uses: sliced_sales
SELECT slicer_id, date_trunc('month', date)::DATE AS month_start, sum(revenue) AS total_revenue,
       count(DISTINCT invoice_no) AS total_orders
FROM sliced_sales
WHERE date IS NOT NULL
GROUP BY ALL
