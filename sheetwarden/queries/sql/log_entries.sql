WITH stripped AS (
    SELECT entry_id, file_id, list_transform(
        [record_id, column_name, change_type, new_value],
        lambda it: nullif(regexp_replace(it, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    ) AS texts
    FROM cleaning_log
)
SELECT file_id, texts[1] AS record_id, lower(texts[2]) AS column_name,
    lower(texts[3]) AS change_type, last(texts[4] ORDER BY entry_id) AS logged_value
FROM stripped
WHERE record_id IS NOT NULL
GROUP BY ALL
