-- uses: run_findings
SELECT run_day, bucket, rule, count(*) AS findings, count(DISTINCT run_id) AS runs
FROM run_documents JOIN run_findings USING (run_id)
WHERE bucket_no <= 3
GROUP BY ALL
