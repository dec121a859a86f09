-- For each column with a rule: [rows, non-null values, distinct values].
WITH tallies AS (
    SELECT 'stored_fact' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM stored_fact)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_dates', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM stored_dates)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_customers', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM stored_customers)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_products', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM stored_products)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_locations', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM stored_locations)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_staging', *
    FROM (SELECT [count(*), count(COLUMNS('^source_|_flag$|_status$'))] FROM stored_staging)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, 'NOT_NULL' AS constraint_type, counts[1] - counts[2] AS violations
FROM tallies
UNION ALL
SELECT table_name, column_name, if(column_name LIKE '%key', 'PRIMARY_KEY', 'UNIQUE'),
       counts[2] - counts[3]
FROM tallies
WHERE table_name != 'stored_fact'
  AND (column_name LIKE '%key' OR column_name IN ('customer_id', 'stock_code', 'country'))
UNION ALL
SELECT 'stored_fact', column_name, 'POSITIVE', breaches
FROM (SELECT count(CASE WHEN COLUMNS('quantity|price|revenue') <= 0 THEN 1 END) FROM stored_fact)
UNPIVOT (breaches FOR column_name IN (COLUMNS(*)))
