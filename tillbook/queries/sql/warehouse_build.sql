-- uses: staging_clean as stored_staging, load_audit as stored_audit, fact_sales as stored_fact
-- uses: dim_date as stored_dates, dim_customer as stored_customers
-- uses: dim_product as stored_products, dim_location as stored_locations
-- uses: model_checks, baseline_reconciliation
SELECT if(unsound + unexpected = 0, 'PASS', 'FAIL') AS status,
       CASE WHEN unsound > 0 THEN 'model_checks'
            WHEN unexpected > 0 THEN 'baseline_reconciliation'
       END AS failed_stage,
       (SELECT count(*) FROM invoice_lines) AS source_rows,
       (SELECT count(*) FROM staging_clean) AS staging_rows,
       (SELECT count(*) FROM fact_sales) AS fact_rows,
       validation_checks, if(unsound > 0, 0, figures) AS baseline_checks,
       if(unsound > 0, unsound, unexpected) AS failed_checks,
       if(unsound > 0, 0, 8)::BIGINT AS analysis_queries,
       if(unsound + unexpected > 0, 0, 5)::BIGINT AS tables_exported
FROM (
    SELECT count(*) AS validation_checks, count(*) FILTER (status = 'FAIL') AS unsound
    FROM model_checks
)
POSITIONAL JOIN (
    SELECT count(*) AS figures, count(*) FILTER (status = 'FAIL') AS unexpected
    FROM baseline_reconciliation
    WHERE baseline = 'release'
)
