WITH runs AS (
    SELECT DISTINCT run_id, issue_key, desk_id,
        coalesce(report_bytes <= 262144000, true) AS fits,
        fits AND desk_id IS NOT NULL AS has_portal,
        fits AND (desk_id IS NULL OR portal_up IS NOT TRUE) AS has_standard,
        CASE WHEN portal_up THEN 'accepted' WHEN NOT portal_up THEN 'refused' END AS portal,
        CASE WHEN standard_up THEN 'accepted' WHEN NOT standard_up THEN 'refused' END AS standard
    FROM validator_responses LEFT JOIN service_desks USING (project_key)
)
SELECT run_id, 'portal' AS item, 1 AS item_no, issue_key, desk_id,
    coalesce(portal, 'timed_out') AS state
FROM runs WHERE has_portal
UNION ALL
SELECT run_id, 'standard', 1 + has_portal::INT, issue_key, NULL, coalesce(standard, 'timed_out')
FROM runs WHERE has_standard
UNION ALL
SELECT run_id, 'comment', 1 + has_portal::INT + has_standard::INT, issue_key, NULL,
    if(has_standard AND standard IS NULL, 'held', 'released')
FROM runs
