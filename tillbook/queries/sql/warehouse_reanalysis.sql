-- uses: model_checks, baseline_reconciliation, product_performance, customer_performance
-- uses: yearly_order_behavior
SELECT 'model_checks' AS report, count(*) AS row_count,
       count(*) FILTER (status = 'FAIL') AS failed_checks
FROM model_checks
UNION ALL
SELECT 'baseline_reconciliation', count(*), count(*) FILTER (status = 'FAIL')
FROM baseline_reconciliation
WHERE baseline = 'release'
UNION ALL SELECT 'core_kpis', count(*), NULL FROM core_kpis
UNION ALL SELECT 'monthly_revenue', count(*), NULL FROM monthly_revenue
UNION ALL SELECT 'country_performance', count(*), NULL FROM country_performance
UNION ALL SELECT 'product_performance', count(*), NULL FROM product_performance
UNION ALL SELECT 'customer_performance', count(*), NULL FROM customer_performance
UNION ALL SELECT 'revenue_concentration', count(*), NULL FROM revenue_concentration
UNION ALL SELECT 'repeat_customers', count(*), NULL FROM repeat_customers
UNION ALL SELECT 'yearly_order_behavior', count(*), NULL FROM yearly_order_behavior
UNION ALL SELECT 'business_findings', 5, NULL
