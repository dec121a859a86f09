-- uses: baseline_metrics
SELECT figure_id, baseline, check_name, actual, expected, slack AS tolerance,
       CASE WHEN slack = 0 THEN if(actual = expected, 'PASS', 'FAIL')
            WHEN regexp_full_match(actual || ';' || expected || ';',
                                   '(-?\d{1,24}(\.\d{1,12})?;){2}')
             AND abs(try_cast(actual AS DECIMAL(38, 12)) - try_cast(expected AS DECIMAL(38, 12)))
                 <= slack THEN 'PASS'
            ELSE 'FAIL'
       END AS status
FROM (SELECT *, coalesce(tolerance, 0) AS slack FROM baseline_figures)
LEFT JOIN baseline_metrics USING (check_name)
