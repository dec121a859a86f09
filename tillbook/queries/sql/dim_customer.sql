-- uses: valid_sales
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
       'IDENTIFIED' AS customer_type
FROM (SELECT DISTINCT customer_id FROM valid_sales WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 0, '[UNKNOWN]', 'ANONYMOUS'
