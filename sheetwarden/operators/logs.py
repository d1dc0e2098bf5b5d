"""Parsing, redaction and job sessionization for the services' JSON logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import (
    evaluate_once,
    map_values,
    cached_expression,
    struct_of,
)
from sheetwarden.functions.json_reading import DOCUMENT, with_parsed_json
from sheetwarden.functions.links import strip_query_and_fragment
from sheetwarden.functions.times import millis_between, parse_zoned_timestamp
from sheetwarden.operators.skew import lookup_join, with_running_aggregates
from sheetwarden.sources.workspace import materialize

_REQUIRED_FIELDS = ("timestamp", "level", "logger", "message")
_OPTIONAL_STRING_FIELDS = ("issue_key", "exception_type", "secure_link")
_OPTIONAL_INTEGER_FIELDS = ("duration_ms", "status_code")
_LINE_ORDER = ("logged_at", "line_id")
_JOB_START_MESSAGE = "job started"
_JOB_END_STATUSES = {
    "job finished": "finished",
    "job skipped": "skipped",
    "job failed": "failed",
}


def parse_log_lines(logs: DataFrame) -> DataFrame:
    """Parse batch or streaming log lines into typed rows, deduplicated by `line_id`.

    A line is `well_formed` if it is a JSON object with a timezone-aware `timestamp` and a `level`,
    `logger` and `message`; all parsed columns are null otherwise. `extras` maps every other
    field to its JSON text, and `redacted_line` is the line with secrets removed from `secure_link`.
    """
    return (
        with_parsed_json(logs, "log_line")
        .withColumn("fixed", _parse_required_fields())
        .withColumns(_parsed_columns())
        .drop("document", "fixed")
        .dropDuplicates(["line_id"])
    )


@cached_expression
def _parse_required_fields() -> Column:
    required_fields = struct_of(
        logged_at=parse_zoned_timestamp(DOCUMENT["timestamp"].string()),
        log_level=DOCUMENT["level"].string(),
        logger=DOCUMENT["logger"].string(),
        message=DOCUMENT["message"].string(),
    )
    return evaluate_once(required_fields)


@cached_expression
def _parsed_columns() -> dict[str, Column]:
    required_text = F.concat("fixed.log_level", "fixed.logger", "fixed.message")
    well_formed = F.col("fixed.logged_at").isNotNull() & required_text.isNotNull()
    fields = DOCUMENT.cast("map<string,variant>")
    extras = F.map_filter(fields, lambda name, _: ~name.isin(*_REQUIRED_FIELDS))
    parsed = {
        **{
            name: F.col("fixed")[name]
            for name in ("logged_at", "log_level", "logger", "message")
        },
        **{name: DOCUMENT[name].string() for name in _OPTIONAL_STRING_FIELDS},
        **{name: DOCUMENT[name].integer() for name in _OPTIONAL_INTEGER_FIELDS},
        "extras": F.transform_values(extras, lambda _, value: F.to_json(value)),
        "redacted_line": _redacted_line(fields),
    }
    return {"well_formed": well_formed} | {
        name: F.when(well_formed, value) for name, value in parsed.items()
    }


def _redacted_line(fields: Column) -> Column:
    link = DOCUMENT["secure_link"].string()
    safe_link = strip_query_and_fragment(link)
    replacement = safe_link.cast("variant")
    redacted = F.transform_values(
        fields,
        lambda name, value: F.when(name == "secure_link", replacement).otherwise(value),
    )
    return F.when(safe_link != link, F.to_json(redacted)).otherwise(F.col("log_line"))


def get_well_formed_lines(logs: DataFrame) -> DataFrame:
    """Return the deduplicated log lines that parsed successfully."""
    return parse_log_lines(logs).where("well_formed")


def find_exposed_links(lines: DataFrame) -> DataFrame:
    """Find links that were logged with a query or fragment, so their tokens can be revoked."""
    return (
        lines.withColumn("safe_link", strip_query_and_fragment("secure_link"))
        .where(F.col("safe_link") != F.col("secure_link"))
        .groupBy("safe_link")
        .agg(
            F.count("*").alias("exposed_lines"),
            F.count_distinct("secure_link").alias("variants"),
            F.min("logged_at").alias("first_seen_at"),
            F.max("logged_at").alias("last_seen_at"),
        )
    )


def compute_error_rates(
    lines: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute the fraction of ERROR and CRITICAL lines per logger and sliding window."""
    line_count = F.count("*")
    error_count = F.count_if(F.col("log_level").isin("ERROR", "CRITICAL"))
    windows = lines.groupBy(
        F.window("logged_at", window_duration, slide_duration), "logger"
    ).agg(
        line_count.alias("line_count"),
        error_count.alias("error_lines"),
        (error_count / line_count).alias("error_share"),
    )
    return windows.select(
        F.col("window.start").alias("window_start"), *windows.columns[1:]
    )


def sessionize_jobs(lines: DataFrame) -> DataFrame:
    """Return one row per started job with its outcome and duration, or `lost` if it has no end.

    A replica runs one job at a time. A job includes its ticket's log lines from its start event to
    its first end event, or until the replica starts another job.
    """
    is_start = F.col("message") == _JOB_START_MESSAGE
    start_event = F.when(is_start, F.struct("line_id", "logged_at", "issue_key"))
    events = lines.select(
        "replica_name",
        *_LINE_ORDER,
        "issue_key",
        "exception_type",
        start_event.alias("opening"),
        map_values("message", _JOB_END_STATUSES).alias("outcome"),
    )
    job_start = F.coalesce("opening", "running")
    job_lines = materialize(
        with_running_aggregates(
            events, ["replica_name"], _LINE_ORDER, latest={"running": F.col("opening")}
        )
        .where(
            job_start.isNotNull()
            & job_start["issue_key"].eqNullSafe(F.col("issue_key"))
        )
        .withColumns(
            {
                "start_line_id": job_start["line_id"],
                "started_at": job_start["logged_at"],
            }
        )
        .drop("opening", "running")
    )
    sort_key = F.struct(*_LINE_ORDER)
    end_event = struct_of(
        place=sort_key, outcome="outcome", exception_type="exception_type"
    )
    job_ends = (
        job_lines.dropna(subset="outcome")
        .groupBy("start_line_id")
        .agg(F.min(end_event).alias("end"))
    )
    job_key = ["start_line_id", "replica_name", "issue_key", "started_at"]
    return (
        lookup_join(job_lines, job_ends, ["start_line_id"])
        .where(F.col("end").isNull() | (sort_key <= F.col("end.place")))
        .groupBy(*job_key, "end")
        .count()
        .select(
            *job_key,
            F.coalesce("end.outcome", F.lit("lost")).alias("outcome"),
            F.col("count").alias("line_count"),
            millis_between("started_at", "end.place.logged_at").alias("elapsed_ms"),
            "end.exception_type",
        )
    )
