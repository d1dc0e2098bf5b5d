-- uses: current_snapshots, snapshot_attachments
SELECT (row_number() OVER (ORDER BY issue_fields.updated DESC, issue_key))::INT AS rank_no,
    issue_key, epoch_ms(issue_fields.updated) AT TIME ZONE 'UTC' AS updated_at,
    issue_fields.summary AS summary, issue_fields.project.project_key AS project_key,
    snapshot_id IN (
        SELECT snapshot_id FROM snapshot_attachments WHERE name ILIKE '%.xlsx' OR name ILIKE '%.xls'
    ) AS has_spreadsheet
FROM current_snapshots
WHERE epoch_ms(issue_fields.updated) >= TIMESTAMP '2026-06-01'
QUALIFY rank_no <= 10
