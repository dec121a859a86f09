SELECT country, round(amount, 2) AS revenue, orders, units,
       round(amount / nullif(sum(amount) OVER (), 0), 6) AS revenue_share
FROM (
    SELECT country, sum(revenue) AS amount, count(DISTINCT invoice_no) AS orders,
           sum(quantity)::BIGINT AS units
    FROM stored_fact
    JOIN stored_locations USING (location_key)
    GROUP BY country
)
