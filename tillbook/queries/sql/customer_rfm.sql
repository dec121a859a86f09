SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_key,
           (max(max(invoice_timestamp::DATE)) OVER () - max(invoice_timestamp::DATE))::INT
               AS recency_days,
           count(DISTINCT invoice_no) AS orders, sum(revenue) AS revenue
    FROM stored_fact
    GROUP BY customer_key
)
WHERE customer_key != 0
