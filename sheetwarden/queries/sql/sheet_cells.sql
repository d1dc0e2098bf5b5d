-- uses: sheet_columns
SELECT DISTINCT file_id, sheet_name, row_no, column_name, cells[place] AS cell_text,
    nullif(regexp_replace(cell_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS value
FROM sheet_rows JOIN sheet_columns USING (file_id, sheet_name)
WHERE row_no > 1
