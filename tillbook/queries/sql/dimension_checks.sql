-- uses: constraint_violations
SELECT *, if(actual_value = expected_value, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'dimension_keys_and_natural_keys_are_unique' AS check_name,
           coalesce(sum(violations), 0)::VARCHAR AS actual_value, '0' AS expected_value
    FROM constraint_violations
    WHERE constraint_type IN ('PRIMARY_KEY', 'UNIQUE')
    UNION ALL
    SELECT 'fact_foreign_keys_resolve', count(*)::VARCHAR, '0'
    FROM stored_fact
    WHERE (date_key IN (SELECT date_key FROM stored_dates)
           AND customer_key IN (SELECT customer_key FROM stored_customers)
           AND product_key IN (SELECT product_key FROM stored_products)
           AND location_key IN (SELECT location_key FROM stored_locations)) IS NOT TRUE
    UNION ALL
    SELECT 'date_dimension_is_continuous', count(*)::VARCHAR, (max(date) - min(date) + 1)::VARCHAR
    FROM stored_dates
    UNION ALL
    SELECT 'fact_date_range_matches_date_dimension_bounds',
           min(invoice_timestamp::DATE) || ' to ' || max(invoice_timestamp::DATE),
           (SELECT min(date) || ' to ' || max(date) FROM stored_dates)
    FROM stored_fact
    UNION ALL
    SELECT 'anonymous_sales_map_to_unknown_customer',
           (SELECT count(*) FILTER (customer_key = 0) FROM stored_fact)::VARCHAR,
           (count(*) - count(customer_id))::VARCHAR
    FROM stored_staging
    WHERE record_status = 'SALE'
)
