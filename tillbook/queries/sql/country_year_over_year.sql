WITH sales AS (
    SELECT country, revenue AS amount, day(invoice_timestamp) AS day,
           date_trunc('month', invoice_timestamp)::DATE AS month,
           (month + INTERVAL 1 YEAR)::DATE AS a_year_on
    FROM stored_fact
    JOIN stored_locations USING (location_key)
), cells AS (
    SELECT *, (SELECT max(invoice_timestamp)::DATE FROM stored_fact) AS last_date
    FROM (SELECT country, month AS month_start FROM sales
          UNION SELECT country, a_year_on FROM sales)
)
SELECT country, month_start, sum(if(month = month_start, amount, 0)) AS revenue,
       sum(if(a_year_on = month_start
                  AND (last_day(month_start) <= last_date OR day <= day(last_date)), amount, 0))
           AS prior_year_revenue,
       revenue / nullif(prior_year_revenue, 0) - 1 AS yoy_growth,
       last_day(month_start) <= last_date AS complete_month
FROM cells
JOIN sales USING (country)
WHERE month_start <= last_date
GROUP BY country, month_start, last_date
