WITH RECURSIVE names AS (
    SELECT stock_code, nullif(description, '[NO DESCRIPTION]') AS name, sum(line_revenue) AS amount
    FROM stored_staging
    WHERE record_status = 'SALE' AND stock_code IS NOT NULL
    GROUP BY ALL
), reachable AS (
    SELECT stock_code, stock_code AS relative FROM names
    UNION
    SELECT reachable.stock_code, onward.stock_code
    FROM reachable
    JOIN names own ON own.stock_code = relative
    JOIN names onward ON onward.name = own.name
)
SELECT stock_code, family_code, count(*) OVER (PARTITION BY family_code) AS family_size,
       coalesce(sum(sum(amount)) OVER (PARTITION BY family_code), 0) AS family_revenue
FROM names
JOIN (SELECT stock_code, min(relative) AS family_code FROM reachable GROUP BY ALL)
    USING (stock_code)
GROUP BY stock_code, family_code
