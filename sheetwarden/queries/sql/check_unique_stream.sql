-- uses: check_unique
SELECT file_id, sheet_name, key_value, occurrences, first_row_no, max(row_no) AS last_row_no
FROM check_unique
GROUP BY ALL
