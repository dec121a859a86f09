SELECT round(customers, 2) AS top_10_customer_revenue,
       round(customers / everything, 6) AS top_10_customer_share,
       round(products, 2) AS top_10_product_revenue,
       round(products / everything, 6) AS top_10_product_share
FROM (SELECT nullif(sum(revenue), 0) AS everything FROM stored_fact)
POSITIONAL JOIN (
    SELECT list_sum(max(amount, 10)) AS customers
    FROM (SELECT sum(revenue) AS amount FROM stored_fact
          WHERE customer_key != 0 GROUP BY customer_key)
)
POSITIONAL JOIN (
    SELECT list_sum(max(amount, 10)) AS products
    FROM (SELECT sum(revenue) AS amount FROM stored_fact GROUP BY product_key)
)
