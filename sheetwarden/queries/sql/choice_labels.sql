-- uses: form_questions
WITH ticked AS (
    SELECT issue_id, question_pos, json_extract(question, '$.choices[*]') AS choices,
        (generate_subscripts(json_extract(answer, '$.choices[*]'), 1) - 1)::INT AS choice_pos,
        unnest(json_extract_string(answer, '$.choices[*]')) AS choice_id
    FROM form_questions
), labelled AS (
    SELECT *, [c ->> 'label' FOR c IN choices IF (c ->> 'id') = choice_id][-1] AS label FROM ticked
)
SELECT issue_id, question_pos, choice_pos, choice_id,
    nullif(regexp_replace(label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS choice_label
FROM labelled
