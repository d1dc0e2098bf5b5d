-- uses: run_findings
SELECT run_id,
    count(*) FILTER (bucket = 'admin_errors') AS admin_errors,
    count(*) FILTER (bucket = 'errors') AS errors,
    count(*) FILTER (bucket = 'warnings') AS warnings,
    count(*) FILTER (bucket = 'info') AS info,
    count(*) FILTER (bucket = 'admin_info') AS admin_info,
    count(*) FILTER (bucket = 'passed') AS passed,
    admin_errors + errors = 0 AS computed_success, success AS stated_success,
    computed_success IS NOT DISTINCT FROM success AS verdict_agrees
FROM run_documents LEFT JOIN run_findings USING (run_id)
GROUP BY run_id, success
