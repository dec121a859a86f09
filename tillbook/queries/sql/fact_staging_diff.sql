SELECT line_id,
       CASE WHEN fact_rows = 0 THEN 'MISSING_IN_FACT'
            WHEN staging_rows = 0 THEN 'NOT_A_STAGED_SALE'
            WHEN fact_rows + staging_rows > 2 THEN 'REPEATED'
            WHEN quantity_difference != 0 OR revenue_difference != 0 THEN 'VALUES_DIFFER'
       END AS problem,
       * EXCLUDE line_id
FROM (
    SELECT line_id, coalesce(s.n, 0) AS staging_rows, coalesce(f.n, 0) AS fact_rows,
           (coalesce(f.units, 0) - coalesce(s.units, 0))::BIGINT AS quantity_difference,
           coalesce(f.amount, 0) - coalesce(s.amount, 0) AS revenue_difference
    FROM (
        SELECT sales_line_id, count(*), sum(quantity), sum(revenue) FROM stored_fact GROUP BY ALL
    ) f(line_id, n, units, amount)
    FULL JOIN (
        SELECT source_line_id, count(*), sum(quantity), sum(line_revenue)
        FROM stored_staging
        WHERE record_status = 'SALE'
        GROUP BY ALL
    ) s(line_id, n, units, amount) USING (line_id)
)
WHERE problem IS NOT NULL
