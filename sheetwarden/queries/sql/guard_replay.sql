-- uses: freshness_guard, snapshot_freshness
WITH known AS (
    SELECT g.*, s.snapshot_id
    FROM freshness_guard g JOIN queue_deliveries USING (delivery_id)
    LEFT JOIN issue_snapshots s ON s.issue_key = g.issue_key AND s.fetched_at <= delivered_at
    QUALIFY 1 = row_number()
        OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC, snapshot_id DESC)
)
SELECT delivery_id, issue_key, snapshot_id,
    reason <> 'forced' AND up_to_date IS TRUE AS skipped_then, skipped AS skipped_now
FROM known LEFT JOIN snapshot_freshness USING (issue_key, snapshot_id)
