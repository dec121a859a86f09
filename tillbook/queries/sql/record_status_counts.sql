-- uses: staging_clean
SELECT record_status, count(*) AS row_count FROM staging_clean GROUP BY ALL
