-- uses: logged_totals, core_kpis, top_country, revenue_concentration, peak_month
SELECT check_name, actual
FROM (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT logged_raw_rows AS original_rows, logged_duplicates AS duplicates_removed,
               logged_staging_rows AS cleaned_staging_rows,
               (SELECT count(*) FROM stored_fact) AS analytical_sales_rows,
               (SELECT count(*) FROM stored_products) AS products,
               total_orders AS orders, identified_customers, sales_date_min AS date_min,
               sales_date_max AS date_max, total_revenue_gbp, units_sold, average_order_value_gbp,
               r.repeat_customers, r.repeat_customer_rate::DECIMAL(38, 6) AS repeat_customer_rate,
               home_revenue AS uk_revenue_gbp,
               home_revenue_share::DECIMAL(38, 6) AS uk_revenue_share,
               top_10_customer_share::DECIMAL(38, 6) AS top_10_customer_share,
               top_10_product_share::DECIMAL(38, 6) AS top_10_product_share,
               p.month_start AS peak_month, p.revenue AS peak_month_revenue_gbp,
               p.orders AS peak_month_orders
        FROM logged_totals
        POSITIONAL JOIN core_kpis
        POSITIONAL JOIN repeat_customers r
        POSITIONAL JOIN revenue_concentration
        POSITIONAL JOIN top_country
        POSITIONAL JOIN peak_month p
    )
)
UNPIVOT INCLUDE NULLS (actual FOR check_name IN (COLUMNS(*)))
