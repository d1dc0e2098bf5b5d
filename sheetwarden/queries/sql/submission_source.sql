-- uses: payloads
SELECT DISTINCT delivery_id, message_id, dequeue_count, payloads.* EXCLUDE (body)
FROM queue_deliveries JOIN payloads USING (body)
