-- uses: repaired_sales
WITH known AS (
    SELECT 'customer' AS kind, customer_id AS member, customer_key AS key FROM stored_customers
    UNION ALL SELECT 'product', stock_code, product_key FROM stored_products
    UNION ALL SELECT 'location', country, location_key FROM stored_locations
), unlisted AS (
    (SELECT 'customer' AS kind, customer_id AS member FROM repaired_sales WHERE member IS NOT NULL
     UNION SELECT 'product', stock_code FROM repaired_sales
     UNION SELECT 'location', country FROM repaired_sales)
    EXCEPT SELECT kind, member FROM known
), keyed AS (
    SELECT kind, member, min(key) AS key FROM known GROUP BY ALL
    UNION ALL
    SELECT kind, member,
           (SELECT coalesce(max(key), 0) FROM known WHERE kind = unlisted.kind)
               + row_number() OVER (PARTITION BY kind ORDER BY member)
    FROM unlisted
), new_fact AS (
    SELECT source_line_id AS sales_line_id, invoice_no, invoice_timestamp,
           strftime(sale_date, '%Y%m%d')::BIGINT AS date_key,
           coalesce(c.key, 0) AS customer_key, p.key AS product_key, l.key AS location_key,
           quantity, unit_price, line_revenue AS revenue
    FROM repaired_sales
    LEFT JOIN keyed c ON c.kind = 'customer' AND c.member = customer_id
    JOIN keyed p ON p.kind = 'product' AND p.member = stock_code
    JOIN keyed l ON l.kind = 'location' AND l.member = country
), old_totals AS (
    SELECT sales_line_id, count(*) AS copies, sum(revenue) AS was FROM stored_fact GROUP BY ALL
)
SELECT sales_line_id,
       CASE WHEN copies IS NULL THEN 'INSERTED' WHEN invoice_no IS NULL THEN 'DELETED'
            ELSE 'REPLACED' END AS action,
       coalesce(copies, 0) AS rows_before, customer_key, product_key, location_key, revenue,
       coalesce(revenue, 0) - coalesce(was, 0) AS revenue_change
FROM old_totals FULL JOIN new_fact USING (sales_line_id)
WHERE copies > 1 OR sales_line_id NOT IN (
    SELECT sales_line_id FROM (FROM new_fact INTERSECT FROM stored_fact)
)
