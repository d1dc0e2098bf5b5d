"""Enrich deliveries and assign their status before the worker opens any dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.operators.forms import extract_issue_contexts
from sheetwarden.operators.freshness import apply_freshness_guard, is_forced
from sheetwarden.operators.resolution import (
    with_dataset_type,
    resolve_source,
    with_ticket_sources,
)
from sheetwarden.operators.skew import lookup_join
from sheetwarden.operators.tickets import get_current_tickets
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workbooks import POSTPONED

READY = "ready"
# Failures that may be resolved by the time the same message is redelivered.
RETRYABLE_STATUSES = ("unknown_issue", "no_dataset", POSTPONED)


def get_tickets_with_context(
    warehouse: Warehouse, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return every current ticket joined to the context from its request form."""
    tickets_df = get_current_tickets(warehouse["issue_snapshots"], options)
    return lookup_join(
        tickets_df,
        extract_issue_contexts(warehouse["issue_forms"], options),
        ["issue_id"],
    )


def filter_to_delivery_tickets(
    deliveries_df: DataFrame, warehouse: Warehouse
) -> Warehouse:
    """Filter snapshots and forms to the deliveries' tickets, so small batches process less data."""
    issue_keys_df = deliveries_df.select("issue_key").distinct()
    snapshots_df = lookup_join(
        warehouse["issue_snapshots"], issue_keys_df, ["issue_key"], "left_semi"
    )
    issue_ids_df = snapshots_df.select("issue_id").distinct()
    forms_df = lookup_join(
        warehouse["issue_forms"], issue_ids_df, ["issue_id"], "left_semi"
    )
    return warehouse.with_tables(issue_snapshots=snapshots_df, issue_forms=forms_df)


def triage_deliveries(
    routed_df: DataFrame, warehouse: Warehouse, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Enrich each routed delivery with its dataset, type, form context and `status`.

    The status is the first match among malformed, exhausted, skipped, unknown_issue and
    no_dataset, otherwise `READY`. Ticket-level data is assembled first, so the deliveries
    are joined only twice: to their ticket and to the file referenced by their secure link.
    """
    files_df = warehouse["dataset_files"]
    tickets_df = get_tickets_with_context(warehouse, options)
    tickets_df = with_ticket_sources(
        tickets_df, warehouse["resource_pages"], files_df, options
    )
    resolved_df = with_dataset_type(
        resolve_source(
            apply_freshness_guard(routed_df, tickets_df, options), files_df, options
        )
    )
    status = (
        F.when(F.col("route") != "process", F.col("route"))
        .when(F.col("skipped"), "skipped")
        .when(F.col("issue_id").isNull(), "unknown_issue")
        .when(F.col("file_id").isNull(), "no_dataset")
        .otherwise(READY)
    )
    return resolved_df.select(
        *routed_df.columns,
        "issue_id",
        "source_kind",
        "file_id",
        "file_name",
        "requested_action",
        "resource_url",
        status.alias("status"),
    )


def mark_postponed(triaged_df: DataFrame, unavailable_files_df: DataFrame) -> DataFrame:
    """Mark ready deliveries for a retry if their file is temporarily unavailable."""
    overrides_df = unavailable_files_df.select(
        "file_id", F.lit(READY).alias("status"), F.lit(POSTPONED).alias("instead")
    )
    joined_df = lookup_join(triaged_df, overrides_df, ["file_id", "status"])
    return joined_df.withColumn("status", F.coalesce("instead", "status")).drop(
        "instead"
    )


def skip_already_reported(
    triaged_df: DataFrame, reported_df: DataFrame | None, options: Options
) -> DataFrame:
    """Skip unforced deliveries whose ticket has a report that is not yet visible in a snapshot.

    This applies if the issue key is in `reported_df`, or if an earlier delivery in
    `triaged_df` is about to produce a report for the ticket.
    """
    delivery_order = F.struct("delivered_at", "delivery_id")
    reports_df = triaged_df.where(F.col("status") == READY).select(
        "issue_key", F.lit(False).alias("published"), delivery_order.alias("first_due")
    )
    if reported_df is not None:
        published_df = reported_df.select("issue_key", F.lit(True).alias("published"))
        reports_df = reports_df.unionByName(published_df, allowMissingColumns=True)
    ticket_reports_df = reports_df.groupBy("issue_key").agg(
        F.bool_or("published").alias("published"), F.min("first_due").alias("first_due")
    )
    has_prior_report = F.col("published") | (delivery_order > F.col("first_due"))
    should_skip = (F.col("route") == "process") & ~is_forced(options) & has_prior_report
    return (
        lookup_join(triaged_df, ticket_reports_df, ["issue_key"])
        .withColumn("status", F.when(should_skip, "skipped").otherwise(F.col("status")))
        .drop("published", "first_due")
    )
