-- uses: trimmed_lines
-- Every distinct cell text, read as a number and as a timestamp.
SELECT cell,
       CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(round(try_cast(cell AS DECIMAL(38, 22)), 4) AS DECIMAL(18, 4))
       END AS number,
       CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){1,2})?')
             AND cell[:4] BETWEEN '1678' AND '2261'
            THEN try_cast(cell AS TIMESTAMP)
       END AS moment
FROM (
    SELECT DISTINCT unnest(
        [invoice, stockcode, description, quantity, invoicedate, price, customer_id, country]
    ) AS cell
    FROM trimmed_lines
)
