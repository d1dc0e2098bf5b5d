-- uses: webhook_intake_stream
WITH pauses AS (
    SELECT *, epoch_us(enqueued_at) - lag(epoch_us(enqueued_at)) OVER in_time AS pause
    FROM webhook_intake_stream
    WINDOW in_time AS (PARTITION BY issue_key ORDER BY enqueued_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER in_time AS burst
    FROM pauses
    WINDOW in_time AS (PARTITION BY issue_key ORDER BY enqueued_at)
)
SELECT issue_key, min(enqueued_at) AS started_at, max(enqueued_at) AS ended_at,
    count(*) AS requests, count(*) FILTER (force_revalidation) AS forced
FROM numbered
GROUP BY issue_key, burst
HAVING count(*) > 1
