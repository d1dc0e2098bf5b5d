"""Queries for webhook requests and queue deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.operators import submissions
from sheetwarden.operators.submissions import PAYLOAD_FIELDS
from sheetwarden.plans.intake import (
    run_backfill,
    run_dead_lettering,
    run_intake,
    run_redrive,
)
from sheetwarden.sources.queue import enqueue, read_queue
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import create_scratch_folder

_OUTPUT_FIELDS = ("dataset_type", "secure_link", "force_revalidation")


def submission_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validated payload with defaults applied, or its rejection reason."""
    normalized = submissions.normalize_submissions(
        Warehouse(spark, data_dir)["webhook_requests"]
    )
    return normalized.select("request_id", "valid", *PAYLOAD_FIELDS, "reject_reason")


def webhook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingress job and return each request's receipt, with its queued message if accepted."""
    requests = Warehouse(spark, data_dir)["webhook_requests"]
    intake = run_intake(requests, create_scratch_folder(spark, "intake"))
    queued = submissions.normalize_submissions(intake.queue).select(
        "request_id", *_OUTPUT_FIELDS, F.col("body").alias("queued_body")
    )
    receipts = intake.receipts.select("request_id", "status_code", "issue_key")
    return receipts.join(queued, "request_id", "left")


def submission_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all accepted requests to a queue folder and return its messages."""
    validated = submissions.validate_requests(
        Warehouse(spark, data_dir)["webhook_requests"]
    )
    queue_path = create_scratch_folder(spark, "queue")
    enqueue(submissions.build_queue_messages(validated), queue_path)
    return read_queue(spark, queue_path)


def submission_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed submission of each distinct delivery with a parseable body."""
    routed = submissions.route_deliveries(
        Warehouse(spark, data_dir)["queue_deliveries"]
    )
    well_formed = routed.where(F.col("route") != "malformed")
    return well_formed.select(
        "delivery_id", "message_id", "dequeue_count", *PAYLOAD_FIELDS
    )


def message_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct delivery as malformed, exhausted or processable."""
    routed = submissions.route_deliveries(
        Warehouse(spark, data_dir)["queue_deliveries"]
    )
    return routed.select(
        "delivery_id", "message_id", "dequeue_count", "route", "issue_key"
    )


def dead_letter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed and exhausted deliveries to the dead-letter table and return it."""
    deliveries = Warehouse(spark, data_dir)["queue_deliveries"]
    return run_dead_lettering(
        deliveries, create_scratch_folder(spark, "dead-letters")
    ).select(
        "delivery_id",
        "original_message_id",
        "dequeue_count",
        "failed_at",
        "error_type",
        "error_message",
        *(f"payload.{name}" for name in ("issue_key", *_OUTPUT_FIELDS)),
        "raw_body",
    )


def revalidation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue and return a forced submission for each ticket last validated against an older spec."""
    responses = Warehouse(spark, data_dir)["validator_responses"]
    return run_backfill(responses, create_scratch_folder(spark, "backfill")).drop(
        "message_id"
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue the dead letters that can now be validated and report why the rest were skipped."""
    warehouse = Warehouse(spark, data_dir)
    output = create_scratch_folder(spark, "redrive")
    dead_letters = run_dead_lettering(warehouse["queue_deliveries"], output)
    decisions = run_redrive(dead_letters, warehouse, output)
    messages = read_queue(spark, f"{output}/queue").select("message_id", "body")
    joined = decisions.join(
        messages.toDF("queued_id", "queued_body"), "queued_id", "left"
    )
    return joined.drop("queued_id")
