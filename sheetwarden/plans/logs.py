"""Jobs that ingest, redact and write structured logs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from sheetwarden.functions.times import utc_date
from sheetwarden.operators.audit import (
    build_audit_events,
    build_audit_totals,
    level_counts,
)
from sheetwarden.operators.logs import (
    find_exposed_links,
    parse_log_lines,
    get_well_formed_lines,
)
from sheetwarden.operators.submissions import route_deliveries
from sheetwarden.operators.triage import triage_deliveries
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.sources.sinks import (
    append,
    append_with_metrics,
    append_new,
    run_concurrently,
    filter_new_rows,
    read_table_like,
)
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize, scratch_scope

_LINE_METADATA_COLUMNS = ("line_id", "replica_name", "ingested_at")


def run_log_ingest(logs: DataFrame, output: str) -> DataFrame:
    """Append well-formed lines to `lines`, partitioned by UTC day, and the rest to `quarantine`.

    Returns all input lines, parsed.
    """
    spark = logs.sparkSession
    parsed = materialize(parse_log_lines(logs).drop("redacted_line", "secure_link"))
    # Range partitioning by time writes few files per day while spreading a skewed day across tasks.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    valid_lines = (
        parsed.where("well_formed")
        .drop("well_formed", "log_line")
        .withColumn("log_day", utc_date("logged_at"))
        .repartitionByRange(num_partitions, "logged_at", "line_id")
    )
    malformed_lines = parsed.where("not well_formed").select(
        *_LINE_METADATA_COLUMNS, "log_line"
    )
    run_concurrently(
        spark,
        lambda: append_new(
            valid_lines, f"{output}/lines", ["line_id"], partition_by="log_day"
        ),
        lambda: append_new(malformed_lines, f"{output}/quarantine", ["line_id"]),
    )
    return parsed


def run_log_redaction(logs: DataFrame, output: str) -> DataFrame:
    """Copy well-formed lines to `redacted_logs` without link secrets; return the exposed links.

    Unparsable lines are excluded because secrets in them cannot be detected.
    """
    lines = materialize(
        get_well_formed_lines(logs).select(
            *_LINE_METADATA_COLUMNS, "logged_at", "secure_link", "redacted_line"
        )
    )
    redacted = lines.select(
        *_LINE_METADATA_COLUMNS, lines["redacted_line"].alias("log_line")
    )
    append_new(redacted, f"{output}/redacted_logs", ["line_id"])
    return find_exposed_links(lines)


def ms_since(start_time: float) -> int:
    """Return the milliseconds elapsed since `start_time`, a `time.monotonic` value."""
    return int((time.monotonic() - start_time) * 1000)


def write_audit(
    events: DataFrame,
    events_path: str,
    totals_path: str,
    start_time: float,
    compression: str | None = None,
) -> None:
    """Write new events from `build_audit_events` and the job's totals as JSON log lines.

    The job's duration is measured from `start_time`. Events are counted during the write, so the
    totals need no extra pass over the data.
    """
    new_events = filter_new_rows(
        events, events_path, ["delivery_id", "stage_no"], fmt="json"
    )
    counts = append_with_metrics(
        new_events, events_path, level_counts(), "json", compression
    )
    append(
        build_audit_totals(events.sparkSession, counts, ms_since(start_time)),
        totals_path,
        fmt="json",
    )


def run_stage_audit(
    warehouse: Warehouse, output: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write the stages each delivery reaches to `audit`, without validating; return the events."""
    start_time = time.monotonic()
    routed = route_deliveries(warehouse["queue_deliveries"], options)
    with scratch_scope():
        triaged = triage_deliveries(routed, warehouse, options).select(
            "delivery_id", "issue_key", "status"
        )
        events = build_audit_events(materialize(triaged))
        write_audit(events, f"{output}/audit", f"{output}/audit_totals", start_time)
        return read_table_like(events, f"{output}/audit", "json")
