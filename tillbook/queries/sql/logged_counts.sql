-- What the audit table says about each sheet, as far as it is readable.
SELECT source_sheet,
       max(n) FILTER (metric = 'starting_row_count') AS logged_raw_rows,
       max(n) FILTER (metric = 'duplicate_rows_removed') AS logged_duplicates,
       max(n) FILTER (metric = 'cleaned_staging_row_count') AS logged_staging_rows,
       max(n) FILTER (metric = 'analytical_sales_row_count') AS logged_sales_rows
FROM (
    SELECT *, if(regexp_full_match(metric_value, '\d{1,15}'), metric_value, NULL)::BIGINT AS n
    FROM stored_audit
)
GROUP BY source_sheet
