-- uses: snapshot_freshness, current_snapshots
SELECT * FROM snapshot_freshness SEMI JOIN current_snapshots USING (snapshot_id)
