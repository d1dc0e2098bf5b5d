-- uses: specified_columns, sheet_cells
SELECT file_id, sheet_name, row_no, column_name,
    CASE
        WHEN NOT CASE data_type
            WHEN 'integer' THEN regexp_full_match(value, '[+-]?\d+')
            WHEN 'decimal' THEN regexp_full_match(value, '[+-]?\d+(\.\d+)?')
            WHEN 'date' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d')
                AND (year(try_cast(value AS DATE)) > 0) IS TRUE
        END THEN 'wrong_type'
        WHEN NOT list_contains(allowed, value) THEN 'not_allowed'
    END AS problem,
    cell_text
FROM specified_columns JOIN sheet_cells USING (file_id, sheet_name, column_name)
WHERE value IS NOT NULL AND problem IS NOT NULL
