-- uses: processable_deliveries, current_snapshots
SELECT delivery_id, issue_key, issue_id, issue_id IS NOT NULL AS resolved
FROM processable_deliveries LEFT JOIN current_snapshots USING (issue_key)
