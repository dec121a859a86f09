SELECT date_trunc('month', invoice_timestamp)::DATE AS month_start,
       coalesce(sum(line_revenue) FILTER (record_status = 'SALE'), 0) AS gross_revenue,
       coalesce(sum(line_revenue) FILTER (record_status = 'CANCELLATION'), 0)
           AS cancellation_revenue,
       coalesce(sum(line_revenue) FILTER (record_status = 'RETURN'), 0) AS return_revenue,
       gross_revenue + cancellation_revenue + return_revenue AS net_revenue,
       count(DISTINCT invoice_no) FILTER (record_status = 'CANCELLATION') AS cancelled_invoices,
       (gross_revenue - net_revenue) / nullif(gross_revenue, 0) AS reversal_share
FROM stored_staging
WHERE invoice_timestamp IS NOT NULL AND record_status IN ('SALE', 'CANCELLATION', 'RETURN')
GROUP BY month_start
