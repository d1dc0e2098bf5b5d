-- uses: passed_except
SELECT run_id, count(rule) AS passed_count,
    coalesce(string_agg(rule, ', ' ORDER BY rule), '') AS passed_rules
FROM run_documents LEFT JOIN passed_except USING (run_id)
GROUP BY run_id
