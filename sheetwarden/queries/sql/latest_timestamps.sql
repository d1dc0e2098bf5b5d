-- uses: freshness_stream
SELECT issue_key, has_report, has_dataset, report_at, dataset_at FROM freshness_stream
