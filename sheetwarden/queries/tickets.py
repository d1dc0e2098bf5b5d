"""Queries over tickets, their attachments and the freshness guard."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.operators import freshness, tickets
from sheetwarden.operators.skew import lookup_join
from sheetwarden.operators.submissions import filter_processable, route_deliveries
from sheetwarden.plans.promotion import Promotion
from sheetwarden.plans.tickets import (
    split_by_id_range,
    load_responses,
    load_snapshots,
    load_transitions,
)
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import create_scratch_folder

REPORTING_DATE = datetime(2026, 7, 1, tzinfo=UTC)
# Simulates at-least-once scheduling: batches are loaded in order, and one is loaded twice.
LOAD_SEQUENCE = (0, 1, 1, 2)


def issue_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge snapshots into the current tickets table and return it."""
    batches = split_by_id_range(
        Warehouse(spark, data_dir)["issue_snapshots"], "snapshot_id", 3
    )
    output_dir = create_scratch_folder(spark, "tickets")
    for batch_id in LOAD_SEQUENCE:
        table = load_snapshots(batches[batch_id], output_dir)
    return table.current().select(
        "issue_key",
        "snapshot_id",
        "fetched_at",
        "issue_id",
        "issue_fields.summary",
        "issue_fields.project.project_key",
        tickets.attachment_count().alias("attachments"),
        "first_fetched_at",
    )


def issue_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert each ticket's latest verdict from its runs and return the table."""
    batches = split_by_id_range(
        Warehouse(spark, data_dir)["validator_responses"], "run_id", 3
    )
    output_dir = create_scratch_folder(spark, "statuses")
    for batch_id in LOAD_SEQUENCE:
        table = load_responses(batches[batch_id], output_dir)
    return table.current()


def issue_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each processable delivery's ticket key to an issue id, if one exists."""
    warehouse = Warehouse(spark, data_dir)
    submissions = filter_processable(route_deliveries(warehouse["queue_deliveries"]))
    latest_snapshots = tickets.get_latest_snapshots(warehouse["issue_snapshots"])
    return lookup_join(submissions, latest_snapshots, ["issue_key"]).select(
        "delivery_id",
        "issue_key",
        "issue_id",
        F.col("issue_id").isNotNull().alias("resolved"),
    )


def attachment_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's current attachments, flagging empty or unknown attachment lists."""
    return tickets.explode_attachments(Warehouse(spark, data_dir)["issue_snapshots"])


def attachment_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag current attachments as reports, freshness guard datasets or validation candidates."""
    return tickets.classify_attachments(Warehouse(spark, data_dir)["issue_snapshots"])


def latest_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest attached workbook, excluding reports, for each ticket that has one."""
    current_tickets = tickets.get_current_tickets(
        Warehouse(spark, data_dir)["issue_snapshots"]
    )
    fields = ("pos", "attachment_id", "filename", "url", "created")
    return current_tickets.where(F.col("candidates") > 0).select(
        "issue_key", *(f"latest_dataset.{name}" for name in fields), "candidates"
    )


def latest_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload timestamps of each ticket's latest report and latest dataset."""
    current_tickets = tickets.get_current_tickets(
        Warehouse(spark, data_dir)["issue_snapshots"]
    )
    return current_tickets.select(
        "issue_key", "has_report", "has_dataset", "report_at", "dataset_at"
    )


def freshness_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each processable delivery is skipped as already up to date, and the reason."""
    warehouse = Warehouse(spark, data_dir)
    submissions = filter_processable(route_deliveries(warehouse["queue_deliveries"]))
    decisions = freshness.apply_freshness_guard(
        submissions, tickets.get_current_tickets(warehouse["issue_snapshots"])
    )
    return decisions.select("delivery_id", "issue_key", "reason", "skipped")


def guard_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's point-in-time freshness verdict alongside its current verdict."""
    warehouse = Warehouse(spark, data_dir)
    submissions = filter_processable(route_deliveries(warehouse["queue_deliveries"]))
    return freshness.replay_freshness_guard(submissions, warehouse["issue_snapshots"])


def recent_issues(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_DATE
) -> DataFrame:
    """Return the 10 most recently updated tickets of the last 30 days, with a spreadsheet flag."""
    return tickets.get_recent_tickets(
        Warehouse(spark, data_dir)["issue_snapshots"], as_of
    )


def ticket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket's stretches as Approved or Needs Revision, built up in successive loads."""
    batches = split_by_id_range(
        Warehouse(spark, data_dir)["validator_responses"], "run_id", 3
    )
    output_dir = create_scratch_folder(spark, "transitions")
    for batch_id in LOAD_SEQUENCE:
        tables = load_transitions(batches[batch_id], output_dir)
    return tables["history"]


def dataset_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each ticket's latest passing dataset to typed tables and profile their columns."""
    warehouse = Warehouse(spark, data_dir)
    batches = split_by_id_range(warehouse["dataset_files"], "file_id", 3)
    promotion = Promotion(warehouse, create_scratch_folder(spark, "promoted"))
    for batch_id in LOAD_SEQUENCE:
        promotion.load(batches[batch_id])
    return promotion.profile()
