-- uses: run_findings
WITH weekly AS (
    SELECT run_id, date_trunc('week', run_day)::DATE AS week_start,
        coalesce(dataset_type, '') AS dataset_type
    FROM run_documents
), weeks AS (
    SELECT week_start, dataset_type, count(*) AS runs FROM weekly GROUP BY ALL
), failures AS (
    SELECT week_start, dataset_type, rule, count(DISTINCT run_id) AS failed_runs
    FROM weekly JOIN run_findings USING (run_id)
    WHERE bucket_no <= 2
    GROUP BY ALL
)
SELECT f.*, w.runs, f.failed_runs / w.runs AS failure_rate,
    (rank() OVER (PARTITION BY week_start, dataset_type ORDER BY f.failed_runs DESC))::INT
        AS rank_no,
    coalesce(earlier.failed_runs, 0) / week_before.runs AS previous_rate
FROM failures f JOIN weeks w USING (week_start, dataset_type)
LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) week_before
    USING (week_start, dataset_type)
LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM failures) earlier
    USING (week_start, dataset_type, rule)
