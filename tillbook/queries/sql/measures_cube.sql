SELECT period, all_countries, place AS country, sum(revenue) AS total_revenue,
       count(DISTINCT invoice_no) AS total_orders, sum(quantity)::BIGINT AS units_sold,
       total_revenue / total_orders AS average_order_value,
       count(DISTINCT nullif(customer_key, 0)) AS identified_customers,
       count(DISTINCT nullif(customer_key, 0)) FILTER (invoices > 1) AS repeat_customers,
       repeat_customers / nullif(identified_customers, 0) AS repeat_customer_rate
FROM (
    SELECT *, if(all_countries, '[ALL]', country) AS place,
           count(DISTINCT invoice_no) OVER (PARTITION BY period, all_countries, place, customer_key)
               AS invoices
    FROM stored_fact
    JOIN stored_dates USING (date_key)
    JOIN stored_locations USING (location_key),
    unnest([strftime(date, '%Y-%m'), year(date) || '-Q' || quarter(date), strftime(date, '%Y'),
            'ALL']) periods(period),
    unnest([false, true]) scopes(all_countries)
)
GROUP BY period, all_countries, place
