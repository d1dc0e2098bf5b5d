"""Predict whether a ticket's next validation run will fail."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.models.training import FitResult, fit_risk_model, categorical_token
from sheetwarden.operators.findings import failing_rules
from sheetwarden.operators.responses import has_passed, parse_runs
from sheetwarden.operators.skew import with_running_aggregates
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize


def extract_run_features(runs_df: DataFrame) -> DataFrame:
    """Return each run's `attempt_no`, `failed` label and point-in-time features as `tokens`."""
    result = struct_of(
        failed=~has_passed(), rules=F.least(F.size(failing_rules()), F.lit(4))
    )
    # Each run emits a prediction event and a result event. At equal timestamps, prediction events
    # sort first, which prevents label leakage between runs that finish at the same time.
    events_df = runs_df.select(
        "run_id",
        "issue_key",
        "project_key",
        "dataset_type",
        "finished_at",
        result.alias("result"),
    ).withColumn("revealed", F.explode(F.lit([False, True])))
    is_result_event = F.col("revealed")
    history_df = with_running_aggregates(
        events_df,
        key=["issue_key"],
        order=["finished_at", "revealed", "run_id"],
        totals={
            "asked": (~is_result_event).cast("int"),
            "known": is_result_event.cast("int"),
            "failures": (is_result_event & F.col("result.failed")).cast("int"),
        },
        latest={"last": F.when(is_result_event, F.col("result"))},
    )
    tokens = F.array(
        categorical_token("project", "project_key"),
        categorical_token("type", "dataset_type"),
        categorical_token("attempt", F.least("asked", F.lit(4))),
        categorical_token("last_failed", "last.failed"),
        categorical_token("last_failing_rules", "last.rules"),
        categorical_token(
            "failure_quarter", F.floor(4 * F.try_divide("failures", "known"))
        ),
    )
    return history_df.where(~is_result_event).select(
        "run_id",
        "issue_key",
        "finished_at",
        (F.col("asked") + 1).cast("int").alias("attempt_no"),
        "result.failed",
        tokens.alias("tokens"),
    )


def fit_failure_risk(warehouse: Warehouse, output: str, cutoff: datetime) -> FitResult:
    """Train on runs finished before `cutoff` and predict the failure risk of later runs."""
    examples_df = materialize(
        extract_run_features(parse_runs(warehouse["validator_responses"]))
    )
    return fit_risk_model(examples_df, "failed", F.col("finished_at") < cutoff, output)
