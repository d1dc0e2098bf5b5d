-- uses: well_formed_lines
SELECT DISTINCT line_id, replica_name, doc IS NOT NULL AS well_formed, logged_at,
    doc ->> 'level' AS log_level, doc ->> 'logger' AS logger, doc ->> 'message' AS message,
    if(json_type(doc, 'issue_key') = 'VARCHAR', doc ->> 'issue_key', NULL) AS issue_key,
    if(json_type(doc, 'exception_type') = 'VARCHAR', doc ->> 'exception_type', NULL)
        AS exception_type,
    try_cast(if(json_type(doc, 'duration_ms') LIKE '%INT', doc ->> 'duration_ms', NULL) AS BIGINT)
        AS duration_ms,
    try_cast(if(json_type(doc, 'status_code') LIKE '%INT', doc ->> 'status_code', NULL) AS BIGINT)
        AS status_code,
    array_to_string(list_sort([
        name FOR name IN json_keys(doc) IF name NOT IN ('timestamp', 'level', 'logger', 'message')
    ]), ',') AS extra_keys
FROM service_logs LEFT JOIN well_formed_lines USING (line_id)
