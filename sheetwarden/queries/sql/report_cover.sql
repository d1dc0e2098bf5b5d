-- uses: run_metadata
SELECT run_id, 'Validation_Report_' || issue_key || '.xlsx' AS report_name,
    concat_ws(
        chr(10),
        'Details',
        'File Name: ' || report_name,
        'Dataset file: ' || coalesce(metadata['file_name'], 'unknown'),
        'Validation Date: ' || coalesce(metadata['validation_date'], 'unknown'),
        'Service Version: unknown',
        'Validator Version: ' || coalesce(metadata['validator_version'], 'unknown'),
        'Spec Version: ' || coalesce(metadata['spec_version'], 'unknown')
    ) AS cover_text
FROM run_documents LEFT JOIN run_metadata USING (run_id)
