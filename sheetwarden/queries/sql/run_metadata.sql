-- uses: run_documents
WITH members AS (
    SELECT run_id, doc -> 'metadata' AS metadata, unnest(json_keys(doc, 'metadata')) AS name
    FROM run_documents
)
SELECT run_id, map(list(name), list(metadata ->> name)) AS metadata
FROM members
WHERE json_type(metadata, name) = 'VARCHAR'
GROUP BY run_id
