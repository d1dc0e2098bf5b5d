-- Each distinct run with its response as JSON, or with a stand-in if that is no object.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(response) THEN response::JSON END AS sent
    FROM validator_responses
)
SELECT * EXCLUDE (response, sent), json_type(sent) IS DISTINCT FROM 'OBJECT' AS broken,
    CASE WHEN NOT broken THEN sent ELSE to_json({
        success: false,
        metadata: {dataset_type: dataset_type},
        admin_errors: [
            {rule: 'SCHEMA_MISMATCH', severity: 'ADMIN', message: 'Unreadable validator response'}
        ]
    }) END AS doc,
    if(json_type(doc, '$.success') = 'BOOLEAN', (doc ->> 'success') = 'true', NULL) AS success,
    (finished_at AT TIME ZONE 'UTC')::DATE AS run_day
FROM parsed
