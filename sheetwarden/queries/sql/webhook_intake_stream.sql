-- uses: payloads
SELECT request_id, received_at AS enqueued_at, payloads.* EXCLUDE (body)
FROM webhook_requests JOIN payloads USING (body)
WHERE key_valid
