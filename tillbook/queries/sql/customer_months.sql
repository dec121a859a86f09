-- The months in which each identified customer bought, and the first of them.
SELECT *, min(month_start) OVER (PARTITION BY customer_key) AS cohort_month
FROM (
    SELECT customer_key, date_trunc('month', invoice_timestamp)::DATE AS month_start,
           sum(revenue) AS spent
    FROM stored_fact
    WHERE customer_key != 0
    GROUP BY ALL
)
