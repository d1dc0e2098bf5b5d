-- uses: dataset_sheets, sheet_cells
SELECT file_id, sheet_name, sheet, is_sole, row_no, value AS record_id,
    count(*) OVER same_key AS occurrences, min(row_no) OVER same_key AS first_row_no
FROM dataset_sheets JOIN sheet_cells USING (file_id, sheet_name)
WHERE column_name = key_column AND value IS NOT NULL
WINDOW same_key AS (PARTITION BY file_id, sheet_name, value)
