-- Every sheet of a dataset, with the spec that it matches, if any.
SELECT file_id, sheet_name, f.dataset_type, issue_key, landed_at, s.* EXCLUDE (dataset_type),
    count(*) OVER (PARTITION BY file_id, s.sheet) = 1 AS is_sole
FROM (SELECT DISTINCT file_id, sheet_name FROM sheet_rows)
JOIN dataset_files f USING (file_id)
LEFT JOIN dataset_specs s ON s.dataset_type = f.dataset_type AND list_contains(
    aliases, lower(regexp_replace(sheet_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
)
