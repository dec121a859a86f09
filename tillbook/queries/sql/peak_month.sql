-- uses: monthly_revenue
SELECT month_start, revenue, orders
FROM monthly_revenue
WHERE complete_month
ORDER BY revenue DESC, month_start
LIMIT 1
