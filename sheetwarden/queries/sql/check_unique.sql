-- uses: keyed_rows
SELECT file_id, sheet_name, row_no, record_id AS key_value, occurrences, first_row_no
FROM keyed_rows
WHERE occurrences > 1
