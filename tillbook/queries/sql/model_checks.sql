-- uses: staging_checks, fact_checks, dimension_checks
FROM staging_checks UNION ALL FROM fact_checks UNION ALL FROM dimension_checks
