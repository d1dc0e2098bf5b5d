-- uses: issue_lookup, latest_dataset, form_context, link_extract, url_screen
WITH candidates AS (
    SELECT delivery_id, 1 AS priority, 'attachment' AS kind, url, filename AS name
    FROM issue_lookup JOIN latest_dataset USING (issue_key)
    UNION ALL
    SELECT delivery_id, 2, 'page', link, file_name
    FROM issue_lookup JOIN form_context USING (issue_id) JOIN link_extract USING (page_url)
    UNION ALL
    SELECT delivery_id, 3, 'secure_link', secure_link, 'secure_dataset.xlsx' FROM submission_source
), chosen AS (
    SELECT delivery_id, kind, file_id, name
    FROM candidates JOIN dataset_files USING (url) JOIN url_screen ON link = url
    WHERE size_bytes <= 262144000 AND (allowed OR kind = 'attachment')
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY priority) = 1
)
SELECT delivery_id, issue_key, coalesce(kind, 'none') AS source_kind, file_id, name AS file_name
FROM issue_lookup LEFT JOIN chosen USING (delivery_id)
WHERE resolved
