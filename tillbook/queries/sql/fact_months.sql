-- Every month from the first fact row's to the last's.
SELECT unnest(generate_series(date_trunc('month', min(invoice_timestamp)), max(invoice_timestamp),
                              INTERVAL 1 MONTH))::DATE AS month_start
FROM stored_fact
