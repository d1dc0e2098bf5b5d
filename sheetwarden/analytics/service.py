"""Service latency and queue backlog metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.times import (
    micros_between,
    millis_between,
    period_index,
    utc_date,
)
from sheetwarden.operators.skew import lookup_join, with_running_aggregates

BURST_GAP_SECONDS = 300
_SECONDS_PER_HOUR = 3600
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def match_requests_to_runs(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """As-of join each request to the next run to finish on its ticket and compute the wait time.

    `run_id` and `wait_ms` are null if there is no such run.
    """
    # In reverse time order, the next run is the last one seen. Runs have a null request id, so
    # they sort before requests with the same timestamp.
    finished_runs = runs.groupBy("issue_key", "finished_at").agg(
        F.min("run_id").alias("run_id")
    )
    run_events = finished_runs.select(
        "issue_key",
        (-F.unix_micros("finished_at")).alias("backwards"),
        F.struct("run_id", "finished_at").alias("run"),
    )
    request_events = requests.select(
        "issue_key",
        (-F.unix_micros("received_at")).alias("backwards"),
        "request_id",
        "received_at",
    )
    timeline = run_events.unionByName(request_events, allowMissingColumns=True)
    matched = with_running_aggregates(
        timeline,
        ["issue_key"],
        ["backwards", "request_id"],
        latest={"run": F.col("run")},
    )
    return matched.dropna(subset="request_id").select(
        "request_id",
        "issue_key",
        "run.run_id",
        millis_between("received_at", "run.finished_at").alias("wait_ms"),
    )


def bucket_requests_by_period(requests: DataFrame) -> DataFrame:
    """Aggregate requests by ticket and `period`, a time bucket too short to span multiple bursts."""
    period = period_index("received_at", BURST_GAP_SECONDS).alias("period")
    return requests.groupBy("issue_key", period).agg(
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count("*").alias("requests"),
        F.count_if("force_revalidation").alias("forced"),
    )


def sessionize_bursts(periods: DataFrame) -> DataFrame:
    """Merge the output of `bucket_requests_by_period` into bursts.

    A burst is two or more requests with gaps of at most `BURST_GAP_SECONDS`. Only the immediately
    preceding period can fall within that gap, so it is looked up with a self-join. Each period is
    then assigned to the most recent burst start, using a running aggregate computed in slices.
    """
    next_period = (F.col("period") + 1).alias("period")
    previous_ends = periods.select(
        "issue_key", next_period, F.col("ended_at").alias("previous_end")
    )
    continues_burst = (
        micros_between("previous_end", "started_at") <= BURST_GAP_SECONDS * 1_000_000
    )
    burst_start = F.when(~continues_burst.eqNullSafe(True), F.col("period"))
    with_previous_end = lookup_join(periods, previous_ends, ["issue_key", "period"])
    return (
        with_running_aggregates(
            with_previous_end,
            ["issue_key"],
            ["period"],
            latest={"last_opened": burst_start},
        )
        .groupBy("issue_key", F.coalesce(burst_start, "last_opened").alias("burst"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("forced").alias("forced"),
        )
        .where(F.col("requests") > 1)
        .drop("burst")
    )


def hourly_backlog(deliveries: DataFrame, max_workers: int = 3) -> DataFrame:
    """Compute pending messages, peak queue depth and desired workers for each hour with a backlog.

    A message is pending from its first enqueue until its last delivery. A sweep line over these
    events yields intervals of constant queue depth, so the cost does not grow with how long
    messages wait.
    """
    pending_intervals = (
        deliveries.groupBy("message_id")
        .agg(F.min("enqueued_at").alias("start"), F.max("delivered_at").alias("end"))
        .where(F.col("start") < F.col("end"))
    )
    is_start = F.col("edge") == "start"
    event_counts = (
        pending_intervals.unpivot([], ["start", "end"], "edge", "at")
        .groupBy("at")
        .agg(F.count_if(is_start).alias("starts"), F.count_if(~is_start).alias("ends"))
    )
    backlog_intervals = with_running_aggregates(
        event_counts,
        key=[],
        order=["at"],
        totals={"pending": F.col("starts") - F.col("ends")},
        latest={"since": F.struct("at", "starts")},
    ).where(F.col("pending") > 0)

    inclusive_end = F.timestamp_micros(F.unix_micros("at") - 1)
    hours = F.sequence(
        period_index("since.at", _SECONDS_PER_HOUR),
        period_index(inclusive_end, _SECONDS_PER_HOUR),
    )
    # Count the messages pending at the start of the hour, plus those that arrive during it.
    covers_hour_start = F.col("since.at") <= F.col("hour_start")
    message_count = F.when(covers_hour_start, F.col("pending")).otherwise(
        F.col("since.starts")
    )
    return (
        backlog_intervals.withColumn("hour", F.explode(hours))
        .withColumn(
            "hour_start", F.timestamp_seconds(F.col("hour") * _SECONDS_PER_HOUR)
        )
        .groupBy("hour_start")
        .agg(
            F.sum(message_count).alias("pending_messages"),
            F.max("pending").alias("peak_pending"),
        )
        .withColumn(
            "workers_wanted", F.least("peak_pending", F.lit(max_workers)).cast("int")
        )
    )


def stage_latencies(log_lines: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate p50, p95 and p99 of logged durations per month, logger and message."""
    percentiles = F.percentile_approx(
        "duration_ms", list(_QUANTILES.values()), round(1 / rank_error)
    )
    month = F.trunc(utc_date("logged_at"), "month").alias("log_month")
    return (
        log_lines.dropna(subset="duration_ms")
        .groupBy(month, "logger", "message")
        .agg(
            F.count("*").alias("samples"),
            F.max("duration_ms").alias("max_ms"),
            percentiles.alias("q"),
        )
        .withColumns({name: F.col("q")[index] for index, name in enumerate(_QUANTILES)})
        .drop("q")
    )
