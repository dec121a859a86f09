-- uses: core_kpis
SELECT kpi, value
FROM (SELECT COLUMNS(* EXCLUDE (sales_date_min, sales_date_max))::DECIMAL(38, 6) FROM core_kpis)
UNPIVOT INCLUDE NULLS (value FOR kpi IN (COLUMNS(*)))
