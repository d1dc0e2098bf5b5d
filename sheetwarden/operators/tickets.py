"""Derive tickets and their attachments from fetched snapshots.

A snapshot stores its attachments as an array, so each is summarized within its own row and only
the summary is shuffled to find the ticket's latest snapshot.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwarden.functions.columns import cached_expression, struct_of
from sheetwarden.functions.times import lenient_instant
from sheetwarden.operators.skew import get_latest_per_key
from sheetwarden.options import DEFAULT_OPTIONS, Options

SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")
_ATTACHMENTS_PATH = "issue_fields.attachments"


def is_report(filename: Column, options: Options = DEFAULT_OPTIONS) -> Column:
    """Return whether the filename contains this ticket's report name, so renamed copies match."""
    report_name = F.concat(F.lit(options.report_prefix), "issue_key")
    return filename.isNotNull() & filename.contains(report_name)


def invalidates_report(filename: Column, options: Options = DEFAULT_OPTIONS) -> Column:
    """Return whether uploading this file makes the ticket's report stale."""
    return _is_workbook(filename) & ~is_report(filename, options)


def is_dataset_candidate(
    filename: Column, options: Options = DEFAULT_OPTIONS
) -> Column:
    """Return whether the file is eligible for validation: a workbook without the report prefix."""
    return _is_workbook(filename) & ~filename.startswith(options.report_prefix)


def _is_workbook(filename: Column) -> Column:
    return filename.isNotNull() & filename.endswith(".xlsx")


def get_latest_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return each ticket's most recently fetched snapshot, regardless of ingestion order."""
    return get_latest_per_key(snapshots_df, ["issue_key"], SNAPSHOT_ORDER)


def merge_snapshots(
    snapshots_df: DataFrame, tickets_df: DataFrame | None = None
) -> DataFrame:
    """Return the ticket rows to upsert when `snapshots_df` is merged into `tickets_df`.

    Each row is the latest snapshot plus `first_fetched_at`. Merging is idempotent and commutative.
    """
    combined_df = snapshots_df.withColumn("first_fetched_at", F.col("fetched_at"))
    if tickets_df is not None:
        affected_keys_df = snapshots_df.select("issue_key").distinct()
        combined_df = combined_df.unionByName(
            tickets_df.join(affected_keys_df, "issue_key", "left_semi")
        )
    return get_latest_per_key(
        combined_df,
        ["issue_key"],
        SNAPSHOT_ORDER,
        first_fetched_at=F.min("first_fetched_at"),
    )


def attachment_count() -> Column:
    """Return a snapshot's number of attachments; null if its fields could not be fetched."""
    count = F.coalesce(F.array_size(_ATTACHMENTS_PATH), F.lit(0))
    return F.when(F.col("issue_fields").isNotNull(), count)


def explode_attachments(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per current attachment. A ticket without any has one row with `pos` -1.

    `list_state` indicates whether the attachment list is `unknown`, `empty` or `listed`.
    """
    count = attachment_count()
    list_state = (
        F.when(count > 0, "listed").when(count == 0, "empty").otherwise("unknown")
    )
    exploded_df = get_latest_snapshots(snapshots_df).select(
        "issue_key",
        list_state.alias("list_state"),
        F.posexplode_outer(_ATTACHMENTS_PATH).alias("pos", "it"),
    )
    return exploded_df.select(
        "issue_key",
        F.coalesce("pos", F.lit(-1)).alias("pos"),
        "list_state",
        *(
            f"it.{name}"
            for name in ("attachment_id", "filename", "url", "created", "size_bytes")
        ),
        F.col("it.author.account_id").alias("author_id"),
    )


def classify_attachments(
    snapshots_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per current attachment, with three flags derived from its filename."""
    filenames_df = snapshots_df.select(
        "issue_key", *SNAPSHOT_ORDER, f"{_ATTACHMENTS_PATH}.filename"
    )
    filename = F.col("filename")
    return (
        get_latest_snapshots(filenames_df)
        .select("issue_key", F.posexplode_outer("filename").alias("pos", "filename"))
        .dropna(subset="pos")
        .withColumns(
            {
                "is_report": is_report(filename, options),
                "is_guard_dataset": invalidates_report(filename, options),
                "is_pickable": is_dataset_candidate(filename, options),
            }
        )
    )


def summarize_snapshots(
    snapshots_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reduce each snapshot to the columns needed by the freshness guard and dataset selection.

    `report_at` and `dataset_at` are the latest parseable upload times. `latest_dataset` is the
    attachment to validate, and `candidates` is the number of eligible attachments.
    """
    return snapshots_df.select(
        "issue_key", *SNAPSHOT_ORDER, "issue_id", *_summary(options)
    )


def get_current_tickets(
    snapshots_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the summary of each ticket's latest snapshot."""
    return get_latest_snapshots(summarize_snapshots(snapshots_df, options))


@cached_expression
def _summary(options: Options) -> tuple[Column, ...]:
    attachments = _select_attachment_fields("filename", "created")
    reports = F.filter(
        attachments, lambda attachment: is_report(attachment["filename"], options)
    )
    datasets = F.filter(
        attachments,
        lambda attachment: invalidates_report(attachment["filename"], options),
    )
    candidates = _ranked_candidates(options)
    return (
        _is_non_empty(reports).alias("has_report"),
        _is_non_empty(datasets).alias("has_dataset"),
        _latest_upload_time(reports).alias("report_at"),
        _latest_upload_time(datasets).alias("dataset_at"),
        F.array_max(candidates).alias("latest_dataset"),
        F.array_size(candidates).cast("bigint").alias("candidates"),
    )


def _select_attachment_fields(*fields: str) -> Column:
    """Select attachment fields outside any lambda, so nested schema pruning can skip the rest."""
    return F.arrays_zip(
        *(F.col(f"{_ATTACHMENTS_PATH}.{name}").alias(name) for name in fields)
    )


def _is_non_empty(attachments: Column) -> Column:
    return F.coalesce(F.array_size(attachments) > 0, F.lit(False))


def _latest_upload_time(attachments: Column) -> Column:
    return F.array_max(F.transform(attachments["created"], lenient_instant))


def _ranked_candidates(options: Options) -> Column:
    """Return dataset candidates that compare by the raw `created` string; the first wins ties."""
    ranked = F.transform(
        _select_attachment_fields("created", "attachment_id", "filename", "url"),
        lambda attachment, pos: struct_of(
            created=attachment["created"],
            precedence=-pos,
            pos=pos,
            attachment_id=attachment["attachment_id"],
            filename=attachment["filename"],
            url=attachment["url"],
        ),
    )
    return F.filter(
        ranked, lambda attachment: is_dataset_candidate(attachment["filename"], options)
    )


def get_recent_tickets(
    snapshots_df: DataFrame, as_of: datetime, days: int = 30, limit: int = 10
) -> DataFrame:
    """Rank the `limit` most recently updated tickets, looking back `days` days from `as_of`."""
    has_spreadsheet = F.exists(
        f"{_ATTACHMENTS_PATH}.filename", lambda name: name.rlike(r"(?i)\.xlsx?\z")
    )
    projected_df = snapshots_df.select(
        "issue_key",
        *SNAPSHOT_ORDER,
        "issue_fields.updated",
        "issue_fields.summary",
        "issue_fields.project.project_key",
        F.coalesce(has_spreadsheet, F.lit(False)).alias("has_spreadsheet"),
    )
    updated_at = F.timestamp_micros(F.try_multiply("updated", F.lit(1000)))
    order = [F.desc("updated_at"), "issue_key"]
    return (
        get_latest_snapshots(projected_df)
        .withColumn("updated_at", updated_at)
        .where(F.col("updated_at") >= as_of - timedelta(days=days))
        .orderBy(*order)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*order)).alias("rank_no"),
            "issue_key",
            "updated_at",
            "summary",
            "project_key",
            "has_spreadsheet",
        )
    )
