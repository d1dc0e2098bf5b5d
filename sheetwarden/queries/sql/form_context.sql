-- uses: answer_index
WITH picked AS (
    SELECT issue_id,
        min_by(answer_text, pos) FILTER (answer_key ILIKE '%data repository%') AS page_url,
        lower(max_by(answer_text, pos) FILTER (answer_key ILIKE '%dataset type%')) AS stated,
        max_by(answer_text, pos) FILTER (
            regexp_matches(lower(answer_key), 'link to the resource|repository')
            AND answer_text LIKE 'http%'
        ) AS resource_url,
        max_by(answer_text, pos) FILTER (answer_key ILIKE '%published or archived%')
            AS requested_action
    FROM issue_forms LEFT JOIN answer_index USING (issue_id)
    GROUP BY issue_id
)
SELECT issue_id, page_url,
    coalesce([w FOR w IN ['jmmi', 'msna', 'esnfi'] IF contains(stated, w)][1], stated) AS form_type,
    resource_url, requested_action
FROM picked
