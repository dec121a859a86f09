WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
    FROM (SELECT DISTINCT invoice_no, product_key FROM stored_fact WHERE product_key IS NOT NULL)
)
SELECT a.product_key AS product_key_a, b.product_key AS product_key_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT invoice_no) FROM items) / (a.orders * b.orders) AS lift
FROM items a
JOIN items b ON a.invoice_no = b.invoice_no AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders
HAVING pair_orders >= 5
