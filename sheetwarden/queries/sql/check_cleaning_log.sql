-- uses: record_cells, log_entries
WITH paired AS (
    SELECT file_id FROM dataset_sheets
    WHERE is_sole AND sheet IN ('raw_data', 'clean_data')
    GROUP BY file_id
    HAVING count(*) = 2
), shared AS (
    SELECT file_id, record_id, column_name, r.row_no, r.value AS raw_value, c.value AS clean_value
    FROM record_cells r JOIN record_cells c USING (file_id, record_id, column_name)
    WHERE r.sheet = 'raw_data' AND c.sheet = 'clean_data'
), changes AS (
    SELECT * FROM log_entries SEMI JOIN paired USING (file_id)
    WHERE change_type = 'change' AND column_name IS NOT NULL
)
SELECT file_id, record_id, column_name,
    CASE
        WHEN row_no IS NULL THEN 'no_target'
        WHEN change_type IS NULL THEN if(raw_value IS DISTINCT FROM clean_value, 'unlogged', NULL)
        WHEN logged_value IS DISTINCT FROM clean_value THEN 'not_applied'
    END AS problem,
    raw_value, clean_value, logged_value
FROM shared FULL JOIN changes USING (file_id, record_id, column_name)
WHERE problem IS NOT NULL
