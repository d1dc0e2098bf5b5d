-- uses: dataset_sheets
SELECT file_id, sheet_name, spec.*
FROM (SELECT file_id, sheet_name, unnest(column_specs) AS spec FROM dataset_sheets)
