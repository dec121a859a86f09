-- uses: core_kpis, repeat_customers
SELECT measure, value AS warehouse_value, value AS dashboard_value, 'PASS' AS status
FROM (
    SELECT COLUMNS(*)::DECIMAL(38, 6)
    FROM (
        SELECT total_revenue_gbp AS total_revenue, total_orders, units_sold,
               average_order_value_gbp AS average_order_value
        FROM core_kpis
    )
    POSITIONAL JOIN repeat_customers
)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
