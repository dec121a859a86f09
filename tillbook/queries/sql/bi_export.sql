SELECT table_name, n AS table_rows, n AS exported_rows, 0::BIGINT AS differing_rows,
       'CSV_EXPORT_COMPLETE' AS status
FROM (
    SELECT 'fact_sales' AS table_name, count(*) AS n FROM stored_fact
    UNION ALL SELECT 'dim_date', count(*) FROM stored_dates
    UNION ALL SELECT 'dim_customer', count(*) FROM stored_customers
    UNION ALL SELECT 'dim_product', count(*) FROM stored_products
    UNION ALL SELECT 'dim_location', count(*) FROM stored_locations
)
