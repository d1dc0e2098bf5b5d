"""Jobs that enqueue submissions and dead-letter messages that cannot be processed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.operators import submissions
from sheetwarden.operators.responses import parse_runs
from sheetwarden.operators.skew import get_latest_per_key
from sheetwarden.operators.status import RUN_ORDER, find_outdated_tickets
from sheetwarden.operators.triage import READY, triage_deliveries
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.sources.keyed import KeyedTable
from sheetwarden.sources.queue import enqueue, read_queue
from sheetwarden.sources.sinks import append_new, read_table_like
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize


class IntakeResult(NamedTuple):
    """The persisted outputs of `run_intake`."""

    receipts: DataFrame
    queue: DataFrame


def run_intake(requests: DataFrame, output: str) -> IntakeResult:
    """Add valid webhook requests to `queue`, and write a receipt for every request to `receipts`."""
    validated = materialize(submissions.validate_requests(requests).drop("body"))
    receipts = submissions.receipts(validated)
    # Enqueue first so that a receipt never acknowledges a message that is missing from the queue.
    enqueue(submissions.build_queue_messages(validated), f"{output}/queue")
    append_new(receipts, f"{output}/receipts", ["request_id"])
    return IntakeResult(
        receipts=read_table_like(receipts, f"{output}/receipts"),
        queue=read_queue(requests.sparkSession, f"{output}/queue"),
    )


def run_dead_lettering(
    deliveries: DataFrame, output: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Append malformed and retry-exhausted deliveries to `dead_letters`; return that table."""
    dead_letters = submissions.dead_letters(
        submissions.route_deliveries(deliveries, options), options
    )
    append_new(dead_letters, f"{output}/dead_letters", ["delivery_id"])
    return read_table_like(dead_letters, f"{output}/dead_letters")


def run_redrive(
    dead_letters: DataFrame,
    warehouse: Warehouse,
    output: str,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Re-evaluate each message's latest dead letter and add it to `queue` if it is now ready.

    Returns `redrive_decisions`: per message, either `requeued` with its `queued_id`, or the reason
    it was skipped. Reruns never enqueue a message twice, and dead letters are never deleted.
    """
    latest = get_latest_per_key(
        dead_letters, ["original_message_id"], ["failed_at", "delivery_id"]
    ).select(
        "delivery_id",
        F.col("original_message_id").alias("message_id"),
        F.lit(None).cast("bigint").alias("dequeue_count"),
        F.col("raw_body").alias("body"),
    )
    attempt_summary = submissions.summarize_attempts(
        warehouse["queue_deliveries"], options
    )
    status = F.col("status")
    is_requeued = F.col("decision") == "requeued"
    decision = (
        F.when((status != "malformed") & (F.col("successes") > 0), "done")
        .when(status == READY, "requeued")
        .otherwise(status)
    )
    body = submissions.build_submission_body(
        **{name: F.col(name) for name in submissions.PAYLOAD_FIELDS}
    )
    # Build the body before triage, which overwrites the requested type with the resolved type.
    routed = submissions.route_deliveries(latest, options).withColumn("body", body)
    decisions = materialize(
        triage_deliveries(routed, warehouse, options)
        .join(attempt_summary.select("message_id", "successes"), "message_id", "left")
        .withColumn("decision", decision)
        .select("message_id", "delivery_id", "issue_key", "decision", "file_id", "body")
        .withColumn("file_id", F.when(is_requeued, F.col("file_id")))
        .withColumn(
            "queued_id", F.when(is_requeued, F.concat(F.lit("redrive-"), "message_id"))
        )
    )
    messages = decisions.where(is_requeued).select(
        F.col("queued_id").alias("message_id"),
        F.current_timestamp().alias("enqueued_at"),
        "body",
    )
    enqueue(messages, f"{output}/queue")
    decisions_table = KeyedTable(
        warehouse.spark, output, "redrive_decisions", ["message_id"]
    )
    decisions_table.upsert(decisions.drop("body"))
    return decisions_table.current()


def run_backfill(responses: DataFrame, output: str) -> DataFrame:
    """Add a forced submission to `queue` for each ticket last validated against an older spec.

    Returns those tickets. Each is enqueued only once per spec version, even across reruns.
    """
    runs = parse_runs(responses).select(
        "issue_key", *RUN_ORDER, "validated_type", "spec_version"
    )
    outdated = materialize(find_outdated_tickets(materialize(runs)))
    messages = outdated.select(
        "message_id", F.current_timestamp().alias("enqueued_at"), "body"
    )
    enqueue(messages, f"{output}/queue")
    return outdated
