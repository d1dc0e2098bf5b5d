-- uses: log_ingest
WITH numbered AS (
    SELECT *, count(*) FILTER (message = 'job started')
        OVER (PARTITION BY replica_name ORDER BY logged_at, line_id) AS job,
        message IN ('job finished', 'job skipped', 'job failed') AS closes
    FROM log_ingest
    WHERE well_formed
), same_ticket AS (
    SELECT * FROM numbered
    WHERE job > 0
    QUALIFY issue_key IS NOT DISTINCT FROM
        first_value(issue_key) OVER (PARTITION BY replica_name, job ORDER BY logged_at, line_id)
), until_closed AS (
    SELECT * FROM same_ticket
    QUALIFY closes::INT = count(*) FILTER (closes)
        OVER (PARTITION BY replica_name, job ORDER BY logged_at, line_id)
)
SELECT first(line_id ORDER BY logged_at, line_id) AS start_line_id, replica_name, issue_key,
    min(logged_at) AS started_at, coalesce(max(message[5:]) FILTER (closes), 'lost') AS outcome,
    count(*) AS line_count,
    (epoch_us(max(logged_at) FILTER (closes)) - epoch_us(min(logged_at))) // 1000 AS elapsed_ms,
    max(exception_type) FILTER (closes) AS exception_type
FROM until_closed
GROUP BY replica_name, job, issue_key
