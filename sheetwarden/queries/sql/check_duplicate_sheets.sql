-- uses: dataset_sheets
SELECT file_id, sheet, count(*) AS match_count,
    string_agg(sheet_name, '/' ORDER BY sheet_name) AS sheet_list
FROM dataset_sheets
WHERE sheet IS NOT NULL AND NOT is_sole
GROUP BY ALL
