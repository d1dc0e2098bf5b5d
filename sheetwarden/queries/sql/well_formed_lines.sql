WITH documents AS (
    SELECT DISTINCT line_id, CASE WHEN json_valid(log_line) THEN log_line::JSON END AS doc
    FROM service_logs
)
SELECT line_id, doc, try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ) AS logged_at
FROM documents
WHERE json_type(doc, ['level', 'logger', 'message']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
    AND logged_at IS NOT NULL
    AND regexp_full_match(
        doc ->> 'timestamp',
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
    )
