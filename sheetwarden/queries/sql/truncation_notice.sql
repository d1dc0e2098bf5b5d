-- uses: detail_budget
SELECT DISTINCT run_id, 'WARNING' AS severity, 'Export Truncated' AS rule,
    'Detailed findings have been truncated to the first 50000 rows.' AS message
FROM detail_budget
WHERE run_truncated
