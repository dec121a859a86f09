-- uses: logged_counts
SELECT source_sheet, COLUMNS('^logged_'), coalesce(staged, 0) AS staging_rows,
       coalesce(sold, 0) AS fact_rows,
       CASE WHEN logged_raw_rows + logged_duplicates + logged_staging_rows + logged_sales_rows
                IS NULL THEN 'UNAUDITED'
            WHEN [staging_rows, staging_rows + logged_duplicates, fact_rows]
                 = [logged_staging_rows, logged_raw_rows, logged_sales_rows] THEN 'PASS'
            ELSE 'FAIL'
       END AS status
FROM logged_counts
FULL JOIN (SELECT source_sheet, count(*) AS staged FROM stored_staging GROUP BY ALL)
    USING (source_sheet)
FULL JOIN (
    SELECT regexp_replace(sales_line_id, ':[^:]*$', '') AS source_sheet, count(*) AS sold
    FROM stored_fact
    GROUP BY ALL
) USING (source_sheet)
