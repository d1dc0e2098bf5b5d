-- uses: specified_columns, sheet_cells
SELECT file_id, sheet_name, column_name, row_no, 'blank_value' AS problem
FROM specified_columns JOIN sheet_cells USING (file_id, sheet_name, column_name)
WHERE mandatory AND value IS NULL
UNION ALL
SELECT file_id, sheet_name, column_name, 1, 'missing_column'
FROM specified_columns ANTI JOIN sheet_columns USING (file_id, sheet_name, column_name)
WHERE mandatory
