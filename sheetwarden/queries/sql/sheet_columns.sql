WITH headers AS (
    SELECT file_id, sheet_name, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
    FROM sheet_rows
    WHERE row_no = 1
)
SELECT file_id, sheet_name,
    lower(regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS column_name,
    min(place) AS place
FROM headers
WHERE column_name <> ''
GROUP BY ALL
