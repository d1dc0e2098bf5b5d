-- uses: run_findings
WITH sized AS (
    SELECT *,
        list_distinct([if(json_type(m) = 'ARRAY', json_array_length(m), 1) FOR m IN members])
            AS lengths
    FROM run_findings
    WHERE bucket_no <= 4 AND list_contains([json_type(m) FOR m IN members], 'ARRAY')
), counted AS (
    SELECT *, if(len(lengths) = 1, lengths[1], 1)::BIGINT AS detail_rows FROM sized
), spent AS (
    SELECT run_id, bucket, seq, rule, detail_rows,
        (sum(detail_rows) OVER (PARTITION BY run_id ORDER BY bucket_no, seq) - detail_rows)::BIGINT
            AS rows_before
    FROM counted
)
SELECT *, greatest(0, least(detail_rows, 50000 - rows_before)) AS kept_rows,
    bool_or(rows_before + greatest(detail_rows, 1) > 50000) OVER (PARTITION BY run_id)
        AS run_truncated
FROM spent
