SELECT period_end, coalesce(sum(revenue), 0) AS total_revenue,
       count(DISTINCT invoice_no) AS total_orders,
       count(DISTINCT nullif(customer_key, 0)) AS identified_customers,
       count(DISTINCT nullif(customer_key, 0)) FILTER (invoices > 1) AS repeat_customers
FROM (
    SELECT period_end, customer_key, invoice_no, sum(revenue) AS revenue,
           count(*) OVER (PARTITION BY period_end, customer_key) AS invoices
    FROM (
        SELECT unnest(generate_series(min(invoice_timestamp)::DATE, max(invoice_timestamp)::DATE,
                                      INTERVAL 1 DAY))::DATE AS period_end
        FROM stored_fact
    )
    LEFT JOIN stored_fact ON invoice_timestamp::DATE BETWEEN period_end - 29 AND period_end
    GROUP BY period_end, customer_key, invoice_no
)
GROUP BY period_end
