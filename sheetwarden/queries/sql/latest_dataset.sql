-- uses: current_snapshots, snapshot_attachments
SELECT issue_key, pos, attachment_id, filename, url, created,
    count(*) OVER (PARTITION BY issue_key) AS candidates
FROM snapshot_attachments SEMI JOIN current_snapshots USING (snapshot_id)
WHERE is_pickable
QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY created DESC NULLS LAST, pos) = 1
