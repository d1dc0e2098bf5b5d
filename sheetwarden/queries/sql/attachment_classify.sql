-- uses: current_snapshots, snapshot_attachments
SELECT issue_key, pos, filename, is_report, is_guard_dataset, is_pickable
FROM snapshot_attachments SEMI JOIN current_snapshots USING (snapshot_id)
