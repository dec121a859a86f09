-- uses: repeat_customers
-- Quotients are doubles here. They pass through a decimal so that exact halves go up.
SELECT round(everything, 2) AS total_revenue_gbp, invoices AS total_orders, units AS units_sold,
       identified_customers AS unique_identified_customers,
       round((everything / invoices)::DECIMAL(38, 9), 2) AS average_order_value_gbp,
       round((identified / identified_customers)::DECIMAL(38, 9), 2)
           AS revenue_per_identified_customer_gbp,
       repeat_customer_rate,
       round(anonymous / nullif(everything, 0), 6) AS anonymous_revenue_share,
       earliest::DATE AS sales_date_min, latest::DATE AS sales_date_max
FROM repeat_customers
POSITIONAL JOIN (
    SELECT sum(revenue) AS everything, sum(if(customer_key = 0, revenue, NULL)) AS anonymous,
           sum(if(customer_key = 0, NULL, revenue)) AS identified,
           count(DISTINCT invoice_no) AS invoices, sum(quantity)::BIGINT AS units,
           min(invoice_timestamp) AS earliest, max(invoice_timestamp) AS latest
    FROM stored_fact
)
