"""Explicit schemas for the input tables. Schema inference is never used."""

_ATTACHMENT_TYPE = """struct<
    attachment_id: bigint, filename: string, url: string, created: string, mime_type: string,
    size_bytes: bigint, author: struct<account_id: string, display_name: string>>"""

TABLE_SCHEMAS = {
    "webhook_requests": "request_id bigint, received_at timestamp, key_valid boolean, body string",
    "queue_deliveries": """
        delivery_id bigint, message_id string, enqueued_at timestamp, delivered_at timestamp,
        dequeue_count bigint, body string, attempt_ok boolean""",
    "issue_snapshots": f"""
        snapshot_id bigint, issue_key string, issue_id bigint, fetched_at timestamp,
        issue_fields struct<
            summary: string, updated: bigint,
            project: struct<project_key: string, project_name: string>,
            attachments: array<{_ATTACHMENT_TYPE}>>""",
    "issue_forms": """
        form_id string, issue_id bigint, form_pos int, submitted boolean, form_name string,
        updated string, form_json string""",
    "resource_pages": "page_url string, fetched_at timestamp, http_status int, html string",
    "dataset_files": """
        file_id bigint, url string, file_name string, issue_key string, dataset_type string,
        landed_at timestamp, size_bytes bigint, workbook binary""",
    "sheet_rows": "file_id bigint, sheet_name string, row_no bigint, cells array<string>",
    "cleaning_log": """
        entry_id bigint, file_id bigint, record_id string, column_name string, change_type string,
        old_value string, new_value string, reason string""",
    "validator_responses": """
        run_id bigint, issue_key string, project_key string, dataset_type string,
        finished_at timestamp, response string, report_bytes bigint, portal_up boolean,
        standard_up boolean""",
    "service_logs": "line_id bigint, replica_name string, ingested_at timestamp, log_line string",
    "service_desks": "project_key string, desk_id bigint, project_id bigint, project_name string",
    "dataset_specs": """
        spec_id bigint, dataset_type string, sheet string, aliases array<string>,
        is_required boolean, key_column string, parent_column string,
        column_specs array<struct<
            column_name: string, data_type: string, mandatory: boolean, allowed: array<string>>>""",
}
