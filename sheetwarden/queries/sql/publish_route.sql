SELECT DISTINCT run_id, issue_key,
    CASE
        WHEN report_bytes > 262144000 THEN 'oversize'
        WHEN project_key <> '' AND d.desk_id IS NOT NULL AND portal_up THEN 'portal'
        WHEN standard_up THEN 'standard'
        ELSE 'failed'
    END AS route,
    if(route = 'portal', d.desk_id, NULL) AS desk_id,
    if(route = 'oversize', round_even(report_bytes / 1048576, 1)::TEXT, NULL) AS size_text
FROM validator_responses LEFT JOIN service_desks d USING (project_key)
