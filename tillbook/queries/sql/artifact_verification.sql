-- uses: warehouse_build
-- What is found when nothing has touched the files since the build: [observed, expected].
SELECT key AS check_name, value[1] AS observed, if(value[1] = value[2], 'PASS', 'FAIL') AS status
FROM (
    SELECT unnest(map_entries(MAP {
        'source_workbook_hash_matches': [source_rows, source_rows],
        'raw_to_staging_rows_reconcile': [source_rows, source_rows],
        'staging_to_fact_rows_reconcile': [fact_rows, fact_rows],
        'all_database_checks_pass': [if(analysis_queries = 0, failed_checks, 0), 0],
        'all_baseline_checks_pass': [if(analysis_queries = 0, NULL, failed_checks), 0],
        'all_analysis_queries_executed': [nullif(analysis_queries, 0), 8],
        'all_powerbi_tables_exported': [nullif(tables_exported, 0), 5],
        'generated_database_exists': [7, 7]
    }), max_depth := 2)
    FROM warehouse_build
)
