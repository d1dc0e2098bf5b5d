"""Derive ticket statuses from validation runs and find tickets that need revalidation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.operators.responses import has_passed
from sheetwarden.operators.skew import (
    lookup_join,
    get_latest_per_key,
    with_running_aggregates,
)
from sheetwarden.operators.submissions import build_submission_body

RUN_ORDER = ("finished_at", "run_id")


def get_latest_statuses(runs_df: DataFrame) -> DataFrame:
    """Return each ticket's latest run, `runs` count and `last_passed_at`, given all distinct runs."""
    results_df = runs_df.select(
        "issue_key", "run_id", "finished_at", "success", "parse_tier"
    )
    last_passed_at = F.max(F.when(has_passed(), F.col("finished_at")))
    return get_latest_per_key(
        results_df,
        ["issue_key"],
        RUN_ORDER,
        runs=F.count("*"),
        last_passed_at=last_passed_at,
    )


def _parse_version(version: Column) -> Column:
    """Parse a version like `2.10.0` into a sortable integer array; null for any other format."""
    is_valid = version.rlike(r"^\d{1,9}\.\d{1,9}\.\d{1,9}\z")
    return F.when(is_valid, F.split(version, r"\.").cast("array<int>"))


def find_outdated_tickets(runs_df: DataFrame) -> DataFrame:
    """Return tickets whose latest run used an older spec than another run of the same type.

    Each row includes the `body` of a forced submission. Its `message_id` is stable as long
    as the ticket's type has the same `newest_version`.
    """
    versioned_df = runs_df.withColumn("version", _parse_version(F.col("spec_version")))
    newest_versions_df = (
        versioned_df.dropna(subset=["validated_type", "version"])
        .groupBy("validated_type")
        .agg(F.max("version").alias("newest"))
    )
    latest_runs_df = get_latest_per_key(versioned_df, ["issue_key"], RUN_ORDER)
    newest_version = F.array_join(F.col("newest").cast("array<string>"), ".")
    idempotency_key = F.to_json(F.array("issue_key", "validated_type", newest_version))
    body = build_submission_body(
        issue_key=F.col("issue_key"),
        dataset_type=F.col("validated_type"),
        force_revalidation=F.lit(True),
    )
    return (
        lookup_join(latest_runs_df, newest_versions_df, ["validated_type"], "inner")
        .where(~F.col("version").eqNullSafe(F.col("newest")))
        .select(
            "issue_key",
            "run_id",
            "validated_type",
            "spec_version",
            newest_version.alias("newest_version"),
            body.alias("body"),
            F.concat(F.lit("revalidation-"), F.sha1(idempotency_key)).alias(
                "message_id"
            ),
        )
    )


def build_status_history(runs_df: DataFrame) -> DataFrame:
    """Collapse each ticket's consecutive runs with the same `passed` value into SCD Type 2 rows."""
    status = F.when(F.col("passed"), "Approved").otherwise("Needs Revision")
    transitions_df = with_running_aggregates(
        runs_df,
        ["issue_key"],
        RUN_ORDER,
        {"runs_before": F.lit(1)},
        {"previous_status": status},
    ).where(~status.eqNullSafe(F.col("previous_status")))
    counted_df = lookup_join(
        transitions_df, runs_df.groupBy("issue_key").count(), ["issue_key"], "inner"
    )
    reverse_ranked_df = counted_df.withColumn(
        "runs_left", F.col("count") - F.col("runs_before")
    )
    next_transition = {"next": F.struct("finished_at", "runs_left")}
    return with_running_aggregates(
        reverse_ranked_df, ["issue_key"], ["runs_left"], latest=next_transition
    ).select(
        "issue_key",
        "run_id",
        status.alias("status"),
        "previous_status",
        F.col("finished_at").alias("valid_from"),
        F.col("next.finished_at").alias("valid_to"),
        (F.col("runs_left") - F.zeroifnull("next.runs_left")).alias("runs"),
    )
