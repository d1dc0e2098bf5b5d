-- Every valid submission body with its normalised fields.
WITH documents AS (
    SELECT body, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT body FROM webhook_requests UNION SELECT body FROM queue_deliveries)
), fields AS (
    SELECT body, doc,
        doc ->> 'issue_key' AS issue_key,
        coalesce(doc ->> 'project_key', '') AS project_key,
        coalesce(doc ->> 'rcid', '') AS rcid,
        lower(CASE
            WHEN json_type(doc, '$.dataset_type') IS NULL THEN ''
            WHEN json_type(doc, '$.dataset_type') = 'VARCHAR' THEN doc ->> 'dataset_type'
            WHEN json_type(doc, '$.dataset_type.value') = 'VARCHAR'
                THEN doc ->> '$.dataset_type.value'
        END) AS dataset_type,
        coalesce(doc ->> 'type_of_output', '') AS type_of_output,
        coalesce(doc ->> 'type_of_programme', '') AS type_of_programme,
        doc ->> 'secure_link' AS secure_link,
        lower(doc ->> 'force_revalidation') AS flag,
        CASE
            WHEN json_type(doc, '$.force_revalidation') IS NULL THEN false
            WHEN flag IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
            WHEN flag IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
            WHEN json_type(doc, '$.force_revalidation') = 'DOUBLE' AND flag IN ('0.0', '1.0')
                THEN flag = '1.0'
        END AS force_revalidation
    FROM documents
)
SELECT * EXCLUDE (doc, flag)
FROM fields
WHERE json_type(doc, '$.issue_key') = 'VARCHAR'
    AND coalesce(json_type(doc, '$.project_key'), 'VARCHAR') = 'VARCHAR'
    AND coalesce(json_type(doc, '$.rcid'), 'VARCHAR') = 'VARCHAR'
    AND coalesce(json_type(doc, '$.type_of_output'), 'VARCHAR') = 'VARCHAR'
    AND coalesce(json_type(doc, '$.type_of_programme'), 'VARCHAR') = 'VARCHAR'
    AND coalesce(json_type(doc, '$.secure_link'), 'NULL') IN ('VARCHAR', 'NULL')
    AND dataset_type IS NOT NULL
    AND force_revalidation IS NOT NULL
