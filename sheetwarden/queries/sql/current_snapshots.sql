SELECT * FROM issue_snapshots
QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, snapshot_id DESC) = 1
