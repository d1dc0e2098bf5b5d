-- uses: check_schema, sheet_cells
SELECT value AS bad_value, count(*) AS count_estimate,
    (sum(count(*)) OVER ())::BIGINT AS total_violations
FROM check_schema JOIN sheet_cells USING (file_id, sheet_name, row_no, column_name)
GROUP BY value
QUALIFY 100 * count_estimate >= total_violations
