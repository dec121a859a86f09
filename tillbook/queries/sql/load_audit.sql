-- uses: judged_lines
UNPIVOT (
    SELECT source_sheet,
           count(*)::VARCHAR AS starting_row_count,
           count_if(copy_no > 1)::VARCHAR AS duplicate_rows_removed,
           count_if(copy_no = 1)::VARCHAR AS cleaned_staging_row_count,
           count_if(copy_no = 1 AND record_status = 'SALE')::VARCHAR AS analytical_sales_row_count
    FROM judged_lines
    GROUP BY source_sheet
) ON COLUMNS(* EXCLUDE source_sheet) INTO NAME metric VALUE metric_value
