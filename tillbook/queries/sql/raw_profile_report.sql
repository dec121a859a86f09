-- uses: profile_coverage, profile_missing, profile_duplicates, profile_grain
-- uses: profile_measures, profile_cancellations
SELECT 'missing_values' AS section, column_name AS metric, missing_count AS metric_value
FROM profile_missing
UNION ALL SELECT 'source', 'original_row_count', count(*) FROM invoice_lines
UNION ALL SELECT 'source', 'column_count', 8
UNION ALL SELECT 'coverage', name, value FROM (UNPIVOT profile_coverage ON COLUMNS('^unique_'))
UNION ALL SELECT 'quality', * FROM (UNPIVOT profile_duplicates ON COLUMNS(*))
UNION ALL SELECT 'quality', * FROM (UNPIVOT profile_grain ON COLUMNS(*))
UNION ALL SELECT 'quality', * FROM (UNPIVOT profile_measures ON COLUMNS(*))
UNION ALL SELECT 'quality', * FROM (UNPIVOT profile_cancellations ON COLUMNS(*))
