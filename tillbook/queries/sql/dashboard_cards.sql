-- uses: sliced_sales
SELECT slicer_id, sum(revenue) AS total_revenue, count(DISTINCT invoice_no) AS total_orders,
       sum(quantity)::BIGINT AS units_sold, total_revenue / total_orders AS average_order_value,
       count(DISTINCT nullif(customer_key, 0)) AS identified_customers,
       count(DISTINCT nullif(customer_key, 0)) FILTER (invoices > 1) AS repeat_customers,
       repeat_customers / nullif(identified_customers, 0) AS repeat_customer_rate
FROM dashboard_slicers
LEFT JOIN (
    SELECT *, count(DISTINCT invoice_no) OVER (PARTITION BY slicer_id, customer_key) AS invoices
    FROM sliced_sales
) USING (slicer_id)
GROUP BY slicer_id
