-- uses: message_route, freshness_guard, source_resolve
SELECT r.message_id, if(route = 'process', 'no_dataset', 'gave_up') AS kind, delivery_id,
    r.issue_key,
    if(route = 'process',
        'Failed to download dataset. No valid Excel attachment or repository link found.',
        'Validation failed after ' || coalesce(r.dequeue_count::TEXT, 'None') || ' attempts.'
    ) AS notice_text
FROM message_route r JOIN queue_deliveries USING (delivery_id)
LEFT JOIN freshness_guard USING (delivery_id)
LEFT JOIN source_resolve USING (delivery_id)
WHERE route <> 'process' OR (NOT skipped AND source_kind = 'none')
QUALIFY row_number() OVER (PARTITION BY r.message_id, kind ORDER BY delivered_at, delivery_id) = 1
