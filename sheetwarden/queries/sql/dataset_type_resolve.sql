-- uses: processable_deliveries, current_snapshots, form_context
WITH sourced AS (
    SELECT d.*, form_type,
        CASE
            WHEN form_type IS NOT NULL THEN 'form'
            WHEN regexp_matches(dataset_type, '[^\s\v\x85\pZ]') THEN 'payload'
            ELSE 'programme'
        END AS type_source
    FROM processable_deliveries d
    LEFT JOIN current_snapshots USING (issue_key)
    LEFT JOIN form_context USING (issue_id)
)
SELECT delivery_id, issue_key,
    CASE type_source WHEN 'form' THEN form_type WHEN 'payload' THEN dataset_type
    ELSE lower(type_of_programme) || if(type_of_output ILIKE '%dataset%', '_dataset', '_analysis')
    END AS dataset_type,
    type_source
FROM sourced
