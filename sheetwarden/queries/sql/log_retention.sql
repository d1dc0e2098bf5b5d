-- uses: log_ingest
SELECT (logged_at AT TIME ZONE 'UTC')::DATE AS log_day, logger, log_level,
    count(*) AS line_count, max(duration_ms) AS max_ms,
    count(*) FILTER (
        (logged_at AT TIME ZONE 'UTC')::DATE + 30
            >= (SELECT (max(ingested_at) AT TIME ZONE 'UTC')::DATE FROM service_logs)
    ) AS stored_lines
FROM log_ingest
WHERE well_formed
GROUP BY log_day, logger, log_level
