-- uses: current_snapshots
SELECT issue_key, snapshot_id, fetched_at, issue_id, issue_fields.summary AS summary,
    issue_fields.project.project_key AS project_key,
    if(issue_fields IS NULL, NULL, coalesce(len(issue_fields.attachments), 0))::INT AS attachments,
    first_fetched_at
FROM current_snapshots
JOIN (SELECT issue_key, min(fetched_at) AS first_fetched_at FROM issue_snapshots GROUP BY ALL)
    USING (issue_key)
