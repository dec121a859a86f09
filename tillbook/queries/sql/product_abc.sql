SELECT product_key, revenue, row_number() OVER best_first AS revenue_position,
       revenue / sum(revenue) OVER () AS revenue_share,
       sum(revenue) OVER best_first / sum(revenue) OVER () AS cumulative_share,
       CASE WHEN sum(revenue) OVER best_first - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN sum(revenue) OVER best_first - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (SELECT product_key, sum(revenue) AS revenue FROM stored_fact GROUP BY product_key)
WHERE product_key IS NOT NULL AND revenue > 0
WINDOW best_first AS (ORDER BY revenue DESC, product_key)
