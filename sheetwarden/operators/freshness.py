"""Freshness guard that prevents a ticket's own report upload from triggering another validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import cached_expression, struct_of
from sheetwarden.operators.skew import (
    lookup_join,
    get_latest_per_key,
    with_running_aggregates,
)
from sheetwarden.operators.tickets import summarize_snapshots
from sheetwarden.options import DEFAULT_OPTIONS, Options


@cached_expression
def report_state() -> Column:
    """Classify the freshness of a summarized ticket's report relative to its dataset.

    Unparseable timestamps are treated as the oldest.
    """
    report_at = F.col("report_at")
    dataset_at = F.col("dataset_at")
    return (
        F.when(~F.col("has_report").eqNullSafe(True), "no_report")
        .when(~F.col("has_dataset"), "report_only")
        .when(F.coalesce(report_at > dataset_at, report_at.isNotNull()), "report_newer")
        .otherwise("report_stale")
    )


def is_up_to_date() -> Column:
    """Return whether a summarized ticket's report is up to date.

    A report without an attached dataset counts as up to date: the dataset is hosted elsewhere, so
    the request was most likely triggered by the report upload.
    """
    return report_state().isin("report_only", "report_newer")


def is_forced(options: Options = DEFAULT_OPTIONS) -> Column:
    """Return whether a submission bypasses the freshness guard."""
    return F.col("force_revalidation") | F.lit(options.force_validation)


def apply_freshness_guard(
    submissions: DataFrame, tickets: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Join each submission to its ticket and add the guard's `reason` and `skipped` columns."""
    forced = is_forced(options)
    return lookup_join(submissions, tickets, ["issue_key"]).withColumns(
        {
            "reason": F.when(forced, "forced").otherwise(report_state()),
            "skipped": ~forced & is_up_to_date(),
        }
    )


def replay_freshness_guard(
    submissions: DataFrame, snapshots: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Evaluate each delivery against the snapshot as of delivery time and the latest snapshot."""
    snapshot_events = summarize_snapshots(snapshots, options).select(
        "issue_key",
        F.col("fetched_at").alias("at"),
        F.lit(False).alias("is_delivery"),
        F.col("snapshot_id").alias("id"),
        struct_of(snapshot_id="snapshot_id", up_to_date=is_up_to_date()).alias("fetch"),
    )
    delivery_events = submissions.select(
        "issue_key",
        F.col("delivered_at").alias("at"),
        F.lit(True).alias("is_delivery"),
        F.col("delivery_id").alias("id"),
        "force_revalidation",
    )
    timeline = with_running_aggregates(
        snapshot_events.unionByName(delivery_events, allowMissingColumns=True),
        key=["issue_key"],
        order=["at", "is_delivery", "id"],
        latest={"then": F.col("fetch")},
    )
    latest_snapshots = get_latest_per_key(
        timeline.where("not is_delivery"), ["issue_key"], ["at", "id"]
    )
    current_state = latest_snapshots.select("issue_key", F.col("fetch").alias("now"))

    def is_skipped(snapshot_col: str) -> Column:
        return ~is_forced(options) & F.col(f"{snapshot_col}.up_to_date").eqNullSafe(
            True
        )

    return lookup_join(
        timeline.where("is_delivery"), current_state, ["issue_key"]
    ).select(
        F.col("id").alias("delivery_id"),
        "issue_key",
        "then.snapshot_id",
        is_skipped("then").alias("skipped_then"),
        is_skipped("now").alias("skipped_now"),
    )
