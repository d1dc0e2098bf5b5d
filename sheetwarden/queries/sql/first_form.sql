SELECT issue_id, form_id, form_name, updated FROM issue_forms WHERE form_pos = 0 AND submitted
