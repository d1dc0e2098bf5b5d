-- uses: webhook_intake_stream
SELECT request_id, q.issue_key, run_id,
    (epoch_us(finished_at) - epoch_us(enqueued_at)) // 1000 AS wait_ms
FROM webhook_intake_stream q
LEFT JOIN validator_responses r ON r.issue_key = q.issue_key AND finished_at >= enqueued_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY finished_at, run_id) = 1
