-- uses: payloads
SELECT DISTINCT delivery_id, message_id, dequeue_count,
    CASE
        WHEN payloads.issue_key IS NULL THEN 'malformed'
        WHEN dequeue_count > 3 THEN 'exhausted'
        ELSE 'process'
    END AS route,
    coalesce(payloads.issue_key, 'UNKNOWN') AS issue_key
FROM queue_deliveries LEFT JOIN payloads USING (body)
