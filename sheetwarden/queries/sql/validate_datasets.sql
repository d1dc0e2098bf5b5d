-- uses: check_missing_sheet, check_duplicate_sheets, check_mandatory
-- uses: check_unique, check_schema, check_cleaning_log
WITH found AS (
    SELECT file_id, 'MissingSheet' AS rule FROM check_missing_sheet
    UNION ALL SELECT file_id, 'DuplicateSheetMatches' FROM check_duplicate_sheets
    UNION ALL SELECT file_id, 'Mandatory' FROM check_mandatory
    UNION ALL SELECT file_id, 'UniqueColumn' FROM check_unique
    UNION ALL SELECT file_id, 'Schema' FROM check_schema
    UNION ALL SELECT file_id, 'CleaningLog' FROM check_cleaning_log
), due AS (
    SELECT file_id, unnest(CASE
        WHEN file_id NOT IN (SELECT file_id FROM sheet_rows) THEN ['Unreadable']
        WHEN dataset_type IN (SELECT dataset_type FROM dataset_specs) THEN [
            'MissingSheet', 'DuplicateSheetMatches', 'Mandatory', 'UniqueColumn', 'Schema',
            'CleaningLog'
        ]
        ELSE ['UnknownType']
    END) AS rule
    FROM dataset_files
    WHERE workbook IS NULL
), counted AS (
    SELECT file_id, rule, rule IN ('Unreadable', 'UnknownType') AS is_admin,
        if(is_admin, 1, count(found.file_id)) AS violations
    FROM due LEFT JOIN found USING (file_id, rule)
    GROUP BY file_id, rule
)
SELECT file_id, rule,
    CASE WHEN is_admin THEN 'admin_errors' WHEN violations > 0 THEN 'errors' ELSE 'passed' END
        AS bucket,
    violations, sum(violations) OVER (PARTITION BY file_id) = 0 AS success
FROM counted
