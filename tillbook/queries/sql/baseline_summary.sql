-- uses: baseline_reconciliation
SELECT baseline, count(*) AS checks_executed, count(*) FILTER (c.status = 'PASS') AS checks_passed,
       count(*) FILTER (c.status = 'FAIL') AS checks_failed, min(c.status) AS status,
       coalesce(list(check_name ORDER BY figure_id) FILTER (c.status = 'FAIL'), []) AS failed_checks
FROM baseline_reconciliation c
GROUP BY baseline
