-- uses: keyed_sheets, keyed_rows, log_entries
WITH paired AS (
    SELECT file_id FROM keyed_sheets
    WHERE is_sole AND sheet IN ('raw_data', 'clean_data')
    GROUP BY file_id
    HAVING count(*) = 2
), mentions AS (
    SELECT file_id, record_id, sheet FROM keyed_rows WHERE sheet IN ('raw_data', 'clean_data')
    UNION
    SELECT file_id, record_id, 'log' FROM log_entries WHERE change_type = 'remove'
)
SELECT file_id, record_id,
    CASE string_agg(sheet, ' ' ORDER BY sheet)
        WHEN 'raw_data' THEN 'unlogged_removal'
        WHEN 'clean_data log' THEN 'not_removed'
        WHEN 'clean_data log raw_data' THEN 'not_removed'
        WHEN 'clean_data' THEN 'added'
        WHEN 'log' THEN 'unknown_record'
    END AS problem
FROM mentions SEMI JOIN paired USING (file_id)
GROUP BY file_id, record_id
HAVING problem IS NOT NULL
