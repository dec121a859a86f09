-- uses: logged_totals
SELECT key AS check_name, value[1]::VARCHAR AS actual_value, value[2]::VARCHAR AS expected_value,
       if(value[1] = value[2], 'PASS', 'FAIL') AS status
FROM (
    SELECT unnest(map_entries(MAP {
        'raw_to_staging_row_reconciliation': [lines + logged_duplicates, logged_raw_rows],
        'staging_row_count_matches_audit': [lines, logged_staging_rows],
        'staging_source_line_id_is_unique': [lines - ids, 0],
        'staging_has_no_exact_business_duplicates': [second_copies, 0],
        'staging_dates_are_valid': [lines - dated, 0],
        'staging_statuses_cover_every_row': [lines - labelled, 0],
        'valid_sale_definition_is_enforced': [false_sales, 0]
    }), max_depth := 2)
    FROM logged_totals
    POSITIONAL JOIN (
        SELECT count(*) AS lines, count(DISTINCT source_line_id) AS ids,
               count(*) FILTER (copy_no = 2) AS second_copies, count(invoice_timestamp) AS dated,
               count(*) FILTER (record_status IN (
                   'SALE', 'CANCELLATION', 'RETURN', 'MISSING_REQUIRED', 'INVALID_QUANTITY',
                   'INVALID_PRICE'
               )) AS labelled,
               count(*) FILTER (record_status = 'SALE' AND true IN (
                   cancellation_flag, return_flag, invalid_quantity_flag, invalid_price_flag,
                   missing_required_flag
               )) AS false_sales
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY invoice_no, stock_code, description, quantity, invoice_timestamp,
                             unit_price, customer_id, country
            ) AS copy_no
            FROM stored_staging
        )
    )
)
