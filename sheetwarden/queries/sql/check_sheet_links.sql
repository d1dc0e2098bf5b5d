-- uses: keyed_sheets, keyed_rows
SELECT file_id, sheet_name, row_no, value AS parent_id
FROM dataset_sheets JOIN sheet_cells child USING (file_id, sheet_name)
WHERE column_name = parent_column AND value IS NOT NULL
    AND file_id IN (SELECT file_id FROM keyed_sheets WHERE is_sole AND sheet = 'clean_data')
    AND NOT EXISTS (
        SELECT 1 FROM keyed_rows k
        WHERE k.file_id = child.file_id AND k.sheet = 'clean_data' AND k.record_id = child.value
    )
