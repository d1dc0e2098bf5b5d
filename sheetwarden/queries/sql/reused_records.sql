-- uses: keyed_rows
WITH held AS (
    SELECT DISTINCT file_id, issue_key, landed_at, record_id
    FROM keyed_rows JOIN dataset_files USING (file_id)
    WHERE sheet = 'clean_data'
), traced AS (
    SELECT file_id, issue_key,
        if(first(issue_key) OVER landing <> issue_key, first(file_id) OVER landing, NULL) AS origin
    FROM held
    WINDOW landing AS (PARTITION BY record_id ORDER BY landed_at, file_id)
), weighed AS (
    SELECT *, count(origin) OVER (PARTITION BY file_id, origin) AS weight FROM traced
)
SELECT file_id, issue_key, count(*) AS record_count, count(origin) AS reused_count,
    count(origin) / count(*) AS reused_share,
    first(origin ORDER BY weight DESC, origin) AS main_origin_id
FROM weighed
GROUP BY ALL
HAVING reused_count > 0
