-- uses: form_answers
WITH filed AS (
    SELECT issue_id, answer_text, unnest([label, question_key]) AS answer_key,
        2 * question_pos + unnest([0, 1]) AS place
    FROM form_answers
)
SELECT issue_id, answer_key, max_by(answer_text, place) AS answer_text,
    (row_number() OVER (PARTITION BY issue_id ORDER BY min(place)) - 1)::INT AS pos
FROM filed
WHERE answer_key <> ''
GROUP BY issue_id, answer_key
