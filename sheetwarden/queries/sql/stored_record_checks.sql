-- uses: check_cleaning_log, check_unique
SELECT * FROM check_cleaning_log
UNION ALL BY NAME
SELECT * EXCLUDE (key_value), key_value AS record_id, 'repeated_key' AS problem FROM check_unique
