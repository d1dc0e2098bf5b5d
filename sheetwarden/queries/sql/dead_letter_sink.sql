-- uses: message_route, payloads
SELECT DISTINCT delivery_id, r.message_id AS original_message_id, r.dequeue_count,
    delivered_at AS failed_at,
    if(route = 'malformed', 'ValueError', 'RuntimeError') AS error_type,
    if(route = 'malformed', 'Malformed JSON payload', 'Exceeded 3 retries') AS error_message,
    r.issue_key, coalesce(dataset_type, '') AS dataset_type, secure_link,
    coalesce(force_revalidation, false) AS force_revalidation, body AS raw_body
FROM message_route r JOIN queue_deliveries USING (delivery_id) LEFT JOIN payloads USING (body)
WHERE route <> 'process'
