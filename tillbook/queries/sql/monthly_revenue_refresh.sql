-- uses: fact_merge
SELECT date_trunc('month', invoice_timestamp)::DATE AS month_start, sum(line.revenue) AS revenue,
       count(DISTINCT invoice_no) AS orders, sum(quantity)::BIGINT AS units,
       sum(if(is_new, line.revenue, 0)) AS added_revenue,
       CASE WHEN bool_and(is_new) THEN 'NEW' WHEN bool_or(is_new) THEN 'RESTATED' ELSE 'UNCHANGED'
       END AS state
FROM (SELECT *, false AS is_new FROM stored_fact UNION ALL SELECT *, true FROM fact_merge) line
GROUP BY month_start
