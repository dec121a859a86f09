-- uses: fact_months, customer_months
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       cohort_size, count(customer_key) AS active_customers,
       active_customers / cohort_size AS retention_rate,
       coalesce(sum(spent), 0) AS revenue
FROM (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size
    FROM customer_months
    GROUP BY ALL
)
JOIN fact_months ON month_start >= cohort_month
LEFT JOIN customer_months USING (cohort_month, month_start)
GROUP BY cohort_month, month_start, cohort_size
