"""Build the audit trail of which stages each delivery reached and where it stopped."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.functions.columns import map_values
from sheetwarden.functions.text import fill_null

LOGGER_NAME = "sheetwarden.worker"
STAGES = ("parse", "retries", "guard", "lookup", "resolve", "validate", "publish")
LEVELS = ("INFO", "WARNING", "ERROR", "CRITICAL")


class _TerminalEvent(NamedTuple):
    stage: str
    level: str
    error_type: str | None
    message: str


# Maps a delivery status to the stage where processing stops and the event logged there.
_TERMINAL_EVENTS = {
    "malformed": _TerminalEvent(
        "parse", "CRITICAL", "ValueError", "malformed message set aside"
    ),
    "exhausted": _TerminalEvent(
        "retries", "CRITICAL", "RuntimeError", "exhausted message set aside"
    ),
    "skipped": _TerminalEvent("guard", "WARNING", None, "report is up to date"),
    "unknown_issue": _TerminalEvent(
        "lookup", "ERROR", "ValueError", "ticket not found"
    ),
    "no_dataset": _TerminalEvent(
        "resolve", "ERROR", "DatasetResolutionError", "no usable dataset"
    ),
    "postponed": _TerminalEvent(
        "validate", "ERROR", "MemoryError", "no memory to open the dataset"
    ),
}


def build_audit_events(
    triaged_df: DataFrame, elapsed_ms: Mapping[str, int] | None = None
) -> DataFrame:
    """Return one event per delivery and stage reached, with the fields of a service log record.

    `elapsed_ms` maps each timed stage to the time from the start of processing to the end of that stage.
    """
    last_stages = {
        status: STAGES.index(event.stage) + 1
        for status, event in _TERMINAL_EVENTS.items()
    }
    stages_reached = F.sequence(
        F.lit(1), map_values("status", last_stages, default=len(STAGES))
    )
    elapsed_by_stage_no = {
        STAGES.index(stage) + 1: ms for stage, ms in (elapsed_ms or {}).items()
    }
    is_terminal_stage = F.col("stage_no") == map_values("status", last_stages)

    def get_terminal_field(field: str) -> Column:
        values = {
            status: getattr(event, field) for status, event in _TERMINAL_EVENTS.items()
        }
        return F.when(is_terminal_stage, map_values("status", values))

    return triaged_df.withColumn("stage_no", F.explode(stages_reached)).select(
        F.current_timestamp().alias("timestamp"),
        fill_null(get_terminal_field("level"), "INFO").alias("level"),
        F.lit(LOGGER_NAME).alias("logger"),
        fill_null(get_terminal_field("message"), "stage passed").alias("message"),
        "delivery_id",
        "issue_key",
        "stage_no",
        F.element_at(F.lit(list(STAGES)), F.col("stage_no")).alias("stage"),
        get_terminal_field("error_type").alias("error_type"),
        map_values("stage_no", elapsed_by_stage_no).cast("bigint").alias("duration_ms"),
    )


def level_counts() -> list[Column]:
    """Return one event count aggregate per log level, aliased to the level name."""
    return [F.count_if(F.col("level") == level).alias(level) for level in LEVELS]


def build_audit_totals(
    spark: SparkSession, counts: Mapping[str, int], duration_ms: int
) -> DataFrame:
    """Return a single log record with a job's duration and its event count per log level."""
    event_counts = F.struct(
        *(F.lit(counts.get(level, 0)).alias(level) for level in LEVELS)
    )
    return spark.range(1, numPartitions=1).select(
        F.current_timestamp().alias("timestamp"),
        F.lit("INFO").alias("level"),
        F.lit(LOGGER_NAME).alias("logger"),
        F.lit("batch finished").alias("message"),
        F.lit(duration_ms).alias("duration_ms"),
        event_counts.alias("events"),
    )
