"""Streaming jobs that maintain running aggregates. Each has a `start_*` and a `get_*_table`.

They set no watermark, because rows must be counted however late they arrive. State holds one small
row per key and per ID seen, so large deployments should use the RocksDB state store. The tables
hold one row per key, with no history of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sheetwarden.analytics.runs import daily_rule_totals
from sheetwarden.analytics.service import bucket_requests_by_period
from sheetwarden.operators import submissions
from sheetwarden.operators.freshness import is_up_to_date
from sheetwarden.operators.logs import compute_error_rates, get_well_formed_lines
from sheetwarden.operators.responses import parse_runs
from sheetwarden.operators.tickets import get_current_tickets
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.sources.keyed import KeyedTable
from sheetwarden.streaming.runner import upsert_updates, build_stream_writer


def get_ledger_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_ledger`."""
    return KeyedTable(spark, output, "ledger", ["message_id"])


def start_ledger(
    deliveries: DataFrame,
    output: str,
    interval: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Track each message's attempts and whether it is done, dead-lettered or due for a retry."""
    attempts_df = submissions.summarize_attempts(deliveries, options)
    table = get_ledger_table(deliveries.sparkSession, output)
    return upsert_updates(
        build_stream_writer(attempts_df, output, "ledger", interval), table
    )


def get_freshness_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_freshness`."""
    return KeyedTable(spark, output, "freshness", ["issue_key"])


def start_freshness(
    snapshots: DataFrame,
    output: str,
    interval: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Track whether each ticket's report is up to date, using its most recently fetched snapshot."""
    freshness_df = get_current_tickets(snapshots, options).select(
        "issue_key",
        "snapshot_id",
        "has_report",
        "has_dataset",
        "report_at",
        "dataset_at",
        is_up_to_date().alias("up_to_date"),
    )
    table = get_freshness_table(snapshots.sparkSession, output)
    return upsert_updates(
        build_stream_writer(freshness_df, output, "freshness", interval), table
    )


def get_rule_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_rule_totals`."""
    return KeyedTable(spark, output, "rule_totals", ["run_day", "bucket", "rule"])


def start_rule_totals(
    responses: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track daily error and warning totals per rule."""
    totals_df = daily_rule_totals(parse_runs(responses))
    table = get_rule_totals_table(responses.sparkSession, output)
    return upsert_updates(
        build_stream_writer(totals_df, output, "rule_totals", interval), table
    )


def get_error_rates_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_error_rates`."""
    return KeyedTable(spark, output, "error_rates", ["window_start", "logger"])


def start_error_rates(
    logs: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track each logger's error rate over sliding windows."""
    rates_df = compute_error_rates(get_well_formed_lines(logs))
    table = get_error_rates_table(logs.sparkSession, output)
    return upsert_updates(
        build_stream_writer(rates_df, output, "error_rates", interval), table
    )


def get_request_periods_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_request_periods`."""
    return KeyedTable(spark, output, "request_periods", ["issue_key", "period"])


def start_request_periods(
    requests: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track each ticket's accepted requests per short period, as input for `sessionize_bursts`.

    Spark's session windows do not support update mode, and would otherwise need a watermark.
    With fixed periods, a late request updates a stored row without requiring a retraction.
    """
    periods_df = bucket_requests_by_period(
        submissions.filter_accepted(submissions.validate_requests(requests))
    )
    table = get_request_periods_table(requests.sparkSession, output)
    return upsert_updates(
        build_stream_writer(periods_df, output, "request_periods", interval), table
    )
