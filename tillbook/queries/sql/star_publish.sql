-- uses: staging_clean, fact_sales, dim_date, load_audit
SELECT 'staging_clean' AS table_name, count(*) AS row_count, sum(line_revenue) AS revenue
FROM staging_clean
UNION ALL SELECT 'fact_sales', count(*), sum(revenue) FROM fact_sales
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_location', count(*), NULL FROM dim_location
UNION ALL SELECT 'load_audit', count(*), NULL FROM load_audit
