SELECT month_start, round(amount, 2) AS revenue, orders, units,
       round(earlier, 2) AS previous_month_revenue, round(amount - earlier, 2) AS mom_change,
       round((amount - earlier) / nullif(earlier, 0), 6) AS mom_growth_pct,
       last_day(month_start) <= (SELECT max(date) FROM stored_dates) AS complete_month
FROM (
    SELECT month_start, sum(revenue) AS amount, count(DISTINCT invoice_no) AS orders,
           sum(quantity)::BIGINT AS units, lag(sum(revenue)) OVER (ORDER BY month_start) AS earlier
    FROM stored_fact
    JOIN (SELECT date_key, date_trunc('month', date)::DATE AS month_start FROM stored_dates)
        USING (date_key)
    GROUP BY month_start
)
