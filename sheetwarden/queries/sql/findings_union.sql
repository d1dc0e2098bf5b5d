-- uses: run_findings
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY bucket_no, seq) - 1)::INT AS position,
    bucket, seq, rule
FROM run_findings
WHERE bucket_no <= 4
