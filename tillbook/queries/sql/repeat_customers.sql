SELECT count(*) FILTER (came_back) AS repeat_customers, count(*) AS identified_customers,
       round(avg(came_back::INT), 6) AS repeat_customer_rate
FROM (
    SELECT min(invoice_no) < max(invoice_no) AS came_back
    FROM stored_fact
    GROUP BY customer_key
    HAVING customer_key != 0
)
