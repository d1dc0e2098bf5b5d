"""Queries for service logs and the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.analytics.service import stage_latencies
from sheetwarden.operators.logs import sessionize_jobs, get_well_formed_lines
from sheetwarden.plans.logs import run_log_ingest, run_log_redaction, run_stage_audit
from sheetwarden.plans.retention import DAILY_TOTALS_KEY, load_log_lines
from sheetwarden.plans.tickets import split_by_id_range
from sheetwarden.sources.sinks import read_table_like
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import create_scratch_folder


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit trail of the stages each delivery reached and where it stopped."""
    return run_stage_audit(
        Warehouse(spark, data_dir), create_scratch_folder(spark, "audit")
    ).select(
        "delivery_id",
        "stage_no",
        "stage",
        "issue_key",
        F.col("level").alias("log_level"),
        "error_type",
        F.col("timestamp").alias("logged_at"),
    )


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated raw log lines, including malformed ones, into a typed table."""
    logs = Warehouse(spark, data_dir)["service_logs"]
    return run_log_ingest(logs, create_scratch_folder(spark, "logs")).select(
        "line_id",
        "replica_name",
        "well_formed",
        "logged_at",
        "log_level",
        "logger",
        "message",
        "issue_key",
        "exception_type",
        "duration_ms",
        "status_code",
        F.array_join(F.sort_array(F.map_keys("extras")), ",").alias("extra_keys"),
    )


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load six log batches, replay the first, and return daily totals with retained line counts."""
    batches = split_by_id_range(
        Warehouse(spark, data_dir)["service_logs"], "line_id", 6
    )
    output = create_scratch_folder(spark, "retention")
    for batch in (*batches, batches[0]):
        tables = load_log_lines(batch, output)
    stored_counts = (
        read_table_like(tables.read("lines"), f"{output}/lines")
        .groupBy(*DAILY_TOTALS_KEY)
        .count()
    )
    totals = tables.read("daily_totals").join(
        stored_counts, list(DAILY_TOTALS_KEY), "left"
    )
    return totals.withColumn("stored_lines", F.zeroifnull("count")).drop("count")


def log_link_redact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the logs with secrets redacted from their links, and return the exposed links."""
    logs = Warehouse(spark, data_dir)["service_logs"]
    return run_log_redaction(logs, create_scratch_folder(spark, "redacted"))


def job_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize log lines into worker jobs, including jobs that never finished."""
    return sessionize_jobs(
        get_well_formed_lines(Warehouse(spark, data_dir)["service_logs"])
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail latencies of each service stage per month."""
    return stage_latencies(
        get_well_formed_lines(Warehouse(spark, data_dir)["service_logs"])
    )
