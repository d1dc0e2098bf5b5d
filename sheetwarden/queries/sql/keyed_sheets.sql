-- uses: dataset_sheets, sheet_columns
SELECT s.* FROM dataset_sheets s JOIN sheet_columns USING (file_id, sheet_name)
WHERE column_name = key_column
