-- uses: fact_months, customer_months
SELECT month_start, count(cohort_month) AS active_customers,
       count(*) FILTER (cohort_month = month_start) AS new_customers,
       count(cohort_month) FILTER (was_active) AS retained_customers,
       active_customers - new_customers - retained_customers AS reactivated_customers,
       count(was_active) FILTER (cohort_month IS NULL) AS lapsed_customers
FROM fact_months
LEFT JOIN (
    FROM customer_months
    FULL JOIN (
        SELECT customer_key, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
               true AS was_active
        FROM customer_months
    ) USING (customer_key, month_start)
) USING (month_start)
GROUP BY month_start
