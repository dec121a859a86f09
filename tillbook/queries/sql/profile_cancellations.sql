-- uses: profiled_lines
SELECT count(*) FILTER (cancels) AS cancellation_rows,
       count(DISTINCT invoice) FILTER (cancels) AS cancellation_invoices,
       count(*) FILTER (NOT cancels AND quantity < 0) AS negative_quantity_non_cancellation_rows,
       count(*) FILTER (cancels AND quantity > 0) AS positive_quantity_cancellation_rows
FROM (SELECT *, (invoice LIKE 'C%') IS TRUE AS cancels FROM profiled_lines)
