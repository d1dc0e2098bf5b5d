-- uses: snapshot_attachments
SELECT issue_key, snapshot_id,
    coalesce(bool_or(is_report), false) AS has_report,
    coalesce(bool_or(is_guard_dataset), false) AS has_dataset,
    max(uploaded_at) FILTER (is_report) AS report_at,
    max(uploaded_at) FILTER (is_guard_dataset) AS dataset_at,
    has_report AND (
        NOT has_dataset OR coalesce(report_at, '-infinity') > coalesce(dataset_at, '-infinity')
    ) AS up_to_date
FROM issue_snapshots LEFT JOIN snapshot_attachments USING (snapshot_id, issue_key)
GROUP BY issue_key, snapshot_id
