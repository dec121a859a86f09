-- uses: logged_totals
WITH figures AS (
    FROM logged_totals
    POSITIONAL JOIN (
        SELECT count(*) AS facts, count(DISTINCT sales_line_id) AS ids, sum(revenue) AS booked,
               count(product_key + location_key) AS complete,
               count(*) FILTER (least(quantity, unit_price, revenue) > 0) AS positive,
               count(*) FILTER (
                   revenue - unit_price::DECIMAL(38, 4) * quantity BETWEEN -0.0001 AND 0.0001
               ) AS priced
        FROM stored_fact
    )
    POSITIONAL JOIN (
        SELECT count(*) AS sales, sum(line_revenue) AS staged
        FROM stored_staging
        WHERE record_status = 'SALE'
    )
    POSITIONAL JOIN (
        SELECT count(*) FILTER (true IN (cancellation_flag, return_flag)) AS leaks
        FROM stored_fact
        JOIN stored_staging ON source_line_id = sales_line_id
    )
)
SELECT key AS check_name, value[1]::VARCHAR AS actual_value, value[2]::VARCHAR AS expected_value,
       if(value[1] = value[2], 'PASS', 'FAIL') AS status
FROM (
    SELECT unnest(map_entries(MAP {
        'fact_row_count_matches_audit': [facts, logged_sales_rows],
        'fact_rows_match_sale_status_rows': [facts, sales],
        'fact_sales_line_id_is_unique': [facts - ids, 0],
        'cancellations_and_returns_are_excluded_from_fact': [leaks, 0],
        'fact_required_fields_are_not_null': [facts - complete, 0],
        'fact_measures_are_positive': [facts - positive, 0],
        'fact_revenue_formula_is_valid': [facts - priced, 0]
    }), max_depth := 2)
    FROM figures
)
UNION ALL
SELECT 'fact_revenue_reconciles_to_staging_sales', round(booked, 2)::VARCHAR,
       round(staged, 2)::VARCHAR, if(abs(booked - staged) <= 0.01, 'PASS', 'FAIL')
FROM figures
