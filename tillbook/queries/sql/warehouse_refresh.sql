-- uses: fact_merge
SELECT *, rows_before + rows_inserted AS rows_after
FROM (
    SELECT 'stored_staging' AS table_name, (SELECT count(*) FROM stored_staging) AS rows_before,
           count(*) FILTER (action = 'INSERTED') AS rows_inserted, 0::BIGINT AS rows_updated
    FROM merged_lines
    UNION ALL
    SELECT 'stored_fact', (SELECT count(*) FROM stored_fact), count(*), 0 FROM fact_merge
    UNION ALL
    SELECT 'stored_customers', count(*) FILTER (action = 'KEPT'),
           count(*) FILTER (action = 'INSERTED'), 0
    FROM dim_customer_upsert
    UNION ALL
    SELECT 'stored_products', count(*) FILTER (action != 'INSERTED'),
           count(*) FILTER (action = 'INSERTED'), count(*) FILTER (action = 'UPDATED')
    FROM dim_product_upsert
    UNION ALL
    SELECT 'stored_locations', count(*), (SELECT count(*) FROM extended_locations) - count(*), 0
    FROM stored_locations
    UNION ALL
    SELECT 'stored_dates', count(date),
           coalesce(max(day) - min(day) + 1, 0) - count(DISTINCT date), 0
    FROM (SELECT date, date AS day FROM stored_dates
          UNION ALL SELECT NULL, sale_date FROM new_sales)
)
