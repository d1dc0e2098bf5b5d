-- uses: run_summary, publish_route
WITH runs AS (
    SELECT coalesce(project_key, '') AS project, strftime(run_day, '%Y-%m') AS month, d.issue_key,
        success, errors + admin_errors AS failing, route
    FROM run_documents d JOIN run_summary USING (run_id) JOIN publish_route USING (run_id)
)
SELECT ['project_month', 'project', NULL, 'all'][grouping(project, month) + 1] AS grain,
    coalesce(project, '') AS project_key, coalesce(month, '') AS run_month, count(*) AS runs,
    count(DISTINCT issue_key) AS tickets, count(*) FILTER (success) AS passed_runs,
    count(*) FILTER (success) / count(*) AS pass_rate, sum(failing)::BIGINT AS error_findings,
    count(*) FILTER (route IN ('oversize', 'failed')) AS undelivered
FROM runs
GROUP BY ROLLUP (project, month)
HAVING count(*) > 0
