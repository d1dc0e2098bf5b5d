-- uses: form_questions, choice_labels
WITH chosen AS (
    SELECT issue_id, question_pos,
        coalesce(string_agg(choice_label, ', ' ORDER BY choice_pos), '') AS labels
    FROM choice_labels
    GROUP BY ALL
)
SELECT issue_id, question_pos, question_id, coalesce(question ->> 'label', '') AS label,
    coalesce(question ->> 'questionKey', '') AS question_key,
    coalesce(labels, regexp_replace(answer ->> 'text', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
        AS answer_text
FROM form_questions LEFT JOIN chosen USING (issue_id, question_pos)
WHERE answer_text <> ''
