-- uses: run_findings
WITH pairs AS (
    SELECT run_id, issue_key,
        lag(run_id) OVER (PARTITION BY issue_key ORDER BY finished_at, run_id) AS previous_run_id
    FROM run_documents
    WHERE NOT broken
    QUALIFY previous_run_id IS NOT NULL
)
SELECT p.run_id, rule, issue_key, previous_run_id,
    count(*) FILTER (f.run_id = previous_run_id) AS findings_before,
    count(*) FILTER (f.run_id = p.run_id) AS findings_now,
    CASE WHEN findings_now = 0 THEN 'fixed' WHEN findings_before = 0 THEN 'new'
        ELSE 'persisting' END AS change_kind
FROM pairs p JOIN run_findings f ON f.run_id IN (p.run_id, previous_run_id)
WHERE bucket_no <= 2
GROUP BY p.run_id, rule, issue_key, previous_run_id
