-- uses: processable_deliveries, freshness_stream
SELECT delivery_id, issue_key,
    CASE
        WHEN force_revalidation THEN 'forced'
        WHEN has_report IS NOT TRUE THEN 'no_report'
        WHEN NOT has_dataset THEN 'report_only'
        WHEN up_to_date THEN 'report_newer'
        ELSE 'report_stale'
    END AS reason,
    reason IN ('report_only', 'report_newer') AS skipped
FROM processable_deliveries LEFT JOIN freshness_stream USING (issue_key)
