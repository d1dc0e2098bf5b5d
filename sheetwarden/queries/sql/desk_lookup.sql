SELECT DISTINCT run_id, project_key, desk_id
FROM validator_responses LEFT JOIN service_desks USING (project_key)
