SELECT stock_code, row_number() OVER by_place AS version, description,
       invoice_timestamp AS valid_from, lead(invoice_timestamp) OVER by_place AS valid_to,
       valid_to IS NULL AS is_current,
       coalesce(lead(place) OVER by_place, lines + 1) - place AS sales_lines
FROM (
    SELECT *, row_number() OVER in_order AS place, lag(description) OVER in_order AS name_before,
           count(*) OVER (PARTITION BY stock_code) AS lines
    FROM stored_staging
    WHERE record_status = 'SALE' AND description != '[NO DESCRIPTION]'
      AND stock_code IS NOT NULL AND invoice_timestamp IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY stock_code
        ORDER BY invoice_timestamp, source_sheet, source_row_number, description
    )
)
WHERE description IS DISTINCT FROM name_before
WINDOW by_place AS (PARTITION BY stock_code ORDER BY place)
