-- uses: new_sales
SELECT *, 'KEPT' AS action FROM stored_customers
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM stored_customers)
           + row_number() OVER (ORDER BY customer_id),
       customer_id, 'IDENTIFIED', 'INSERTED'
FROM (SELECT customer_id FROM new_sales EXCEPT SELECT customer_id FROM stored_customers)
WHERE customer_id IS NOT NULL
