-- uses: current_snapshots, snapshot_attachments
SELECT issue_key, coalesce(a.pos, -1) AS pos,
    CASE WHEN a.pos >= 0 THEN 'listed' WHEN issue_fields IS NULL THEN 'unknown' ELSE 'empty' END
        AS list_state,
    attachment_id, filename, url, created, size_bytes, author.account_id AS author_id
FROM current_snapshots LEFT JOIN snapshot_attachments a USING (snapshot_id, issue_key)
