SELECT customer_key, count(*) AS orders, max(gap) FILTER (place = 2)::INT AS days_to_second_order,
       avg(gap) AS mean_gap_days, median(gap) AS median_gap_days, max(gap)::INT AS max_gap_days
FROM (
    SELECT customer_key, day - lag(day) OVER by_day AS gap, row_number() OVER by_day AS place
    FROM (
        SELECT customer_key, invoice_no, min(invoice_timestamp)::DATE AS day
        FROM stored_fact
        WHERE customer_key != 0
        GROUP BY ALL
    )
    WINDOW by_day AS (PARTITION BY customer_key ORDER BY day, invoice_no)
)
GROUP BY customer_key
HAVING orders > 1
