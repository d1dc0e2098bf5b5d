-- uses: truncation_notice
SELECT run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY bucket_no NULLS FIRST, seq) AS row_no,
    severity, rule, coalesce(sheet_name, '') AS sheet_name,
    coalesce(column_name, '') AS column_name, message
FROM (FROM run_findings WHERE bucket_no <= 4 UNION ALL BY NAME FROM truncation_notice)
