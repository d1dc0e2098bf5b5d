-- uses: run_findings
SELECT run_id, bucket, rule, if(bucket = 'warnings', 'Warning', 'Error') AS severity_label,
    count(*) AS findings,
    (row_number() OVER (PARTITION BY run_id ORDER BY bucket <> 'errors', bucket, min(seq)))::INT
        AS row_no
FROM run_findings
WHERE bucket_no <= 3
GROUP BY run_id, bucket, rule
