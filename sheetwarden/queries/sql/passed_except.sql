-- uses: rule_counts
SELECT run_id, rule FROM run_findings WHERE bucket = 'passed'
EXCEPT
SELECT run_id, rule FROM rule_counts
