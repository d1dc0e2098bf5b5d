"""Queries that replay whole tables through the streaming jobs, restarting between batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sheetwarden.analytics.service import sessionize_bursts
from sheetwarden.operators.submissions import PAYLOAD_FIELDS, normalize_submissions
from sheetwarden.operators.uploads import extract_receipts, extract_reports
from sheetwarden.operators.workbooks import build_sheet_inventory
from sheetwarden.plans.worker import Worker
from sheetwarden.sources.queue import read_queue
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import create_scratch_folder
from sheetwarden.streaming import intake, monitors, unique_keys, uploads
from sheetwarden.streaming.runner import StartedQueries, replay_table, replay_tables
from sheetwarden.streaming.worker import start_worker, summarize_ticket_activity


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[[DataFrame, str], StartedQueries],
    fmt: str = "parquet",
) -> str:
    """Replay a table through `start(stream_df, output_dir)` and return the output directory."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    num_cores = spark.sparkContext.defaultParallelism
    replay_table(
        warehouse,
        table,
        lambda stream_df: start(stream_df, output_dir),
        fmt,
        state_partitions=num_cores,
    )
    return output_dir


def webhook_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON webhook request files through the intake job and return the resulting queue."""
    output_dir = _run_replay(
        spark, data_dir, "webhook_requests", intake.start_intake, fmt="json"
    )
    submissions = normalize_submissions(read_queue(spark, f"{output_dir}/queue"))
    return submissions.select("request_id", "enqueued_at", *PAYLOAD_FIELDS)


def workbook_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as they land and return the sheet inventory."""
    output_dir = _run_replay(
        spark, data_dir, "dataset_files", intake.start_workbook_ingest
    )
    return build_sheet_inventory(intake.read_landed_cells(spark, output_dir))


def attempt_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each message's attempts and status from a stream of attempt outcomes."""
    output_dir = _run_replay(spark, data_dir, "queue_deliveries", monitors.start_ledger)
    return monitors.get_ledger_table(spark, output_dir).current()


def freshness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ticket's freshness verdict from snapshots that may arrive out of order."""
    output_dir = _run_replay(
        spark, data_dir, "issue_snapshots", monitors.start_freshness
    )
    return monitors.get_freshness_table(spark, output_dir).current()


def rule_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily error and warning counts per rule from a stream of validator responses."""
    output_dir = _run_replay(
        spark, data_dir, "validator_responses", monitors.start_rule_totals
    )
    return monitors.get_rule_totals_table(spark, output_dir).current()


def log_errors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logger's error rate over one-hour windows that slide every 15 minutes."""
    output_dir = _run_replay(
        spark, data_dir, "service_logs", monitors.start_error_rates
    )
    return monitors.get_error_rates_table(spark, output_dir).current()


def trigger_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of requests for one ticket within minutes, which indicate a retrigger loop."""
    output_dir = _run_replay(
        spark, data_dir, "webhook_requests", monitors.start_request_periods
    )
    return sessionize_bursts(
        monitors.get_request_periods_table(spark, output_dir).current()
    )


def check_unique_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate keys in a stream where sheet rows and headers may arrive out of order."""
    warehouse = Warehouse(spark, data_dir)

    def start_queries(rows: DataFrame, output_dir: str) -> StartedQueries:
        unique_keys.start_key_extraction(rows, warehouse, output_dir).awaitTermination()
        return unique_keys.start_key_counting(rows.sparkSession, output_dir)

    output_dir = _run_replay(spark, data_dir, "sheet_rows", start_queries)
    return unique_keys.get_duplicate_keys_table(spark, output_dir).current()


def submission_worker_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what the streaming worker received, did not process and reported, per ticket."""
    warehouse = Warehouse(spark, data_dir)

    def start_queries(deliveries: DataFrame, output_dir: str) -> StartedQueries:
        return start_worker(deliveries, Worker(warehouse, output_dir))

    output_dir = _run_replay(spark, data_dir, "queue_deliveries", start_queries)
    return summarize_ticket_activity(Worker(warehouse, output_dir))


def upload_settlement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay reports and receipts as independent streams and return the final outbox."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    responses = warehouse["validator_responses"]
    replay_tables(
        spark,
        [extract_reports(responses), extract_receipts(responses)],
        lambda reports, receipts: uploads.start_settlement(
            reports, receipts, warehouse, output_dir
        ),
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    uploads.time_out_uploads(spark, output_dir)
    return uploads.get_settlement_tables(spark, output_dir)["outbox"]
