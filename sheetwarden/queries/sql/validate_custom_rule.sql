-- uses: record_cells
WITH rosters AS (
    SELECT file_id, sheet_name FROM dataset_sheets JOIN sheet_columns USING (file_id, sheet_name)
    WHERE dataset_type = 'msna' AND sheet = 'roster' AND is_sole AND column_name = 'parent_uuid'
), members AS (
    SELECT file_id, value AS record_id, count(*) AS counted
    FROM rosters JOIN sheet_cells USING (file_id, sheet_name)
    WHERE column_name = 'parent_uuid'
    GROUP BY ALL
)
SELECT file_id, record_id, 'RosterSize' AS rule, row_no,
    try_cast(value AS BIGINT) AS stated_size, coalesce(counted, 0) AS roster_rows
FROM record_cells JOIN rosters USING (file_id) LEFT JOIN members USING (file_id, record_id)
WHERE sheet = 'clean_data' AND column_name = 'hh_size' AND regexp_full_match(value, '\d{1,9}')
    AND stated_size <> roster_rows
