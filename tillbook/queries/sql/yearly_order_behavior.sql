SELECT year, round(amount, 2) AS revenue, n AS orders, units,
       round((amount / n)::DECIMAL(38, 9), 2) AS average_order_value,
       round((ladder[(n + 1) // 2] + ladder[n // 2 + 1]) * 0.5, 2) AS median_order_value,
       round((units / n)::DECIMAL(38, 9), 2)::DOUBLE AS average_units_per_order,
       round(amount / nullif(lag(amount) OVER (ORDER BY year), 0) - 1, 6) AS yoy_revenue_growth,
       CASE WHEN year = min(year) OVER () AND opened > make_date(year, 1, 1)
                THEN strftime(opened, 'PARTIAL: starts %B %-d')
            WHEN year = max(year) OVER () AND closed < make_date(year, 12, 31)
                THEN strftime(closed, 'PARTIAL: ends %B %-d')
            ELSE 'COMPLETE'
       END AS coverage
FROM (
    SELECT year, sum(worth) AS amount, count(*) AS n, sum(items)::BIGINT AS units,
           list(worth ORDER BY worth) AS ladder, min(opened)::DATE AS opened,
           max(closed)::DATE AS closed
    FROM (
        SELECT year(invoice_timestamp) AS year, sum(revenue) AS worth, sum(quantity) AS items,
               min(invoice_timestamp) AS opened, max(invoice_timestamp) AS closed
        FROM stored_fact
        GROUP BY year, invoice_no
    )
    GROUP BY year
)
