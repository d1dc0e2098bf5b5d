-- uses: run_documents
WITH buckets(bucket, singular, bucket_no) AS (
    VALUES ('admin_errors', 'admin_error', 1), ('errors', 'error', 2), ('warnings', 'warning', 3),
        ('info', 'info', 4), ('admin_info', 'admin_info', 5), ('passed', 'passed', 6)
), lists AS (
    SELECT run_id, bucket, bucket_no,
        try_cast(doc -> if(json_exists(doc, bucket), bucket, singular) AS JSON[]) AS items
    FROM run_documents, buckets
), listed AS (
    SELECT run_id, bucket, bucket_no, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM lists
)
SELECT run_id, bucket, bucket_no,
    row_number() OVER (PARTITION BY run_id, bucket ORDER BY place) - 1 AS seq,
    if(json_type(item, 'rule') = 'VARCHAR', item ->> 'rule', '') AS rule,
    if(json_type(item, 'message') = 'VARCHAR', item ->> 'message', NULL) AS message,
    if(json_type(item, 'severity') = 'VARCHAR', item ->> 'severity', NULL) AS severity,
    if(json_type(item, 'sheet_name') = 'VARCHAR', item ->> 'sheet_name', NULL) AS sheet_name,
    if(json_type(item, 'column_name') = 'VARCHAR', item ->> 'column_name', NULL) AS column_name,
    json_extract(item, '$.details.*') AS members
FROM listed
WHERE json_type(item) = 'OBJECT'
