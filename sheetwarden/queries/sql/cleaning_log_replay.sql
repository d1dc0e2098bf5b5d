-- uses: record_cells, log_entries
SELECT file_id, record_id, column_name,
    if(change_type IS NULL, value, logged_value) AS cell_text, change_type IS NOT NULL AS logged
FROM record_cells
ANTI JOIN (FROM log_entries WHERE change_type = 'remove') USING (file_id, record_id)
LEFT JOIN (FROM log_entries WHERE change_type = 'change') USING (file_id, record_id, column_name)
WHERE sheet = 'raw_data'
