-- uses: staging_clean, valid_sales
SELECT (SELECT count(*) FROM invoice_lines) AS starting_row_count,
       (SELECT count(*) FROM invoice_lines) - count(*) AS duplicate_rows_removed,
       count(*) AS cleaned_staging_row_count,
       count(*) FILTER (record_status = 'SALE') AS analytical_sales_row_count,
       count(*) FILTER (record_status != 'SALE') AS excluded_from_analytical_sales,
       count(*) FILTER (description_missing_flag) AS description_values_imputed,
       count(*) FILTER (customer_missing_flag) AS customer_ids_left_missing,
       count(*) FILTER (cancellation_flag) AS cancellation_rows,
       count(*) FILTER (return_flag) AS return_rows,
       count(*) FILTER (invalid_quantity_flag) AS invalid_quantity_rows,
       count(*) FILTER (invalid_price_flag) AS invalid_price_rows,
       count(*) FILTER (missing_required_flag) AS missing_required_rows,
       (SELECT min(invoice_timestamp) FROM valid_sales) AS sales_date_min,
       (SELECT max(invoice_timestamp) FROM valid_sales) AS sales_date_max,
       (SELECT coalesce(sum(line_revenue), 0) FROM valid_sales) AS sales_revenue
FROM staging_clean
