-- uses: keyed_rows, sheet_cells
SELECT file_id, sheet, record_id, row_no, column_name, value
FROM keyed_rows JOIN sheet_cells USING (file_id, sheet_name, row_no)
WHERE is_sole AND row_no = first_row_no
