SELECT message_id, count(*) AS deliveries,
    count(*) FILTER (NOT attempt_ok) AS failures,
    count(*) FILTER (attempt_ok) AS successes,
    CASE WHEN successes > 0 THEN 'done' WHEN failures >= 3 THEN 'dead' ELSE 'retry' END AS status,
    max(delivered_at) AS last_delivered_at
FROM (SELECT DISTINCT * FROM queue_deliveries)
GROUP BY message_id
