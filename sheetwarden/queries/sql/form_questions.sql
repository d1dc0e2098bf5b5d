-- The questions of each request form in document order, with their answers as JSON.
WITH forms AS (
    SELECT issue_id, CASE WHEN json_valid(form_json) THEN form_json::JSON END AS doc,
        json_keys(doc, '$.design.questions') AS ids
    FROM issue_forms
    WHERE form_pos = 0 AND submitted
), listed AS (
    SELECT issue_id, doc, (generate_subscripts(ids, 1) - 1)::INT AS question_pos,
        unnest(ids) AS question_id
    FROM forms
)
SELECT issue_id, question_pos, question_id,
    json_extract(doc, '$.design.questions."' || question_id || '"') AS question,
    json_extract(doc, '$.state.answers."' || question_id || '"') AS answer
FROM listed
