-- The attachments of every snapshot, with their roles and upload times.
WITH listed AS (
    SELECT snapshot_id, issue_key,
        (generate_subscripts(issue_fields.attachments, 1) - 1)::INT AS pos,
        unnest(issue_fields.attachments) AS item
    FROM issue_snapshots
), flat AS (
    SELECT snapshot_id, issue_key, pos, item.*, coalesce(item.filename, '') AS name FROM listed
)
SELECT *,
    contains(name, 'Validation_Report_' || issue_key) AS is_report,
    ends_with(name, '.xlsx') AND NOT is_report AS is_guard_dataset,
    ends_with(name, '.xlsx') AND NOT starts_with(name, 'Validation_Report_') AS is_pickable,
    CASE
        WHEN regexp_full_match(created, '\d{8}')
            THEN try_strptime(created, '%Y%m%d') AT TIME ZONE 'UTC'
        WHEN created[12:13] = '24' THEN NULL
        WHEN regexp_full_match(created, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?')
            THEN try_cast(created AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN regexp_full_match(
            created, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)'
        ) THEN try_cast(created AS TIMESTAMPTZ)
    END AS uploaded_at
FROM flat
