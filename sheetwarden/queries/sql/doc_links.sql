-- uses: run_metadata
WITH links(link_no, title, url, type_part) AS (
    VALUES (1, 'User guide', 'https://docs.example/guide', ''),
        (2, 'Common errors', 'https://docs.example/errors', ''),
        (3, 'Market template', 'https://docs.example/market', 'jmmi')
)
SELECT run_id, link_no, title, url
FROM run_documents LEFT JOIN run_metadata USING (run_id)
JOIN links ON contains(coalesce(metadata['dataset_type'], ''), type_part)
WHERE success IS NOT TRUE
