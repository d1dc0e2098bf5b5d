"""The submission queue: a folder of JSON Lines files with one message per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.sources.folders import Folder
from sheetwarden.sources.sinks import append_new

# `body` is the submission as JSON text; `request_id` is null unless a webhook call queued it.
MESSAGE_SCHEMA = (
    "message_id string, request_id bigint, enqueued_at timestamp, body string"
)


def enqueue(messages_df: DataFrame, path: str) -> None:
    """Append messages that are not already in the queue, creating the queue if needed."""
    if Folder(messages_df.sparkSession, path).glob("_spark_metadata"):
        raise ValueError(
            f"a stream writes the queue {path}, so readers would ignore other files"
        )
    append_new(messages_df, path, ["message_id"], fmt="json")


def read_queue(spark: SparkSession, path: str) -> DataFrame:
    """Read all messages in the queue as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).json(path)


def follow_queue(spark: SparkSession, path: str) -> DataFrame:
    """Read the queue as a streaming DataFrame."""
    return spark.readStream.schema(MESSAGE_SCHEMA).json(path)


def build_first_deliveries(messages_df: DataFrame) -> DataFrame:
    """Build one first-attempt delivery record per message, using the `queue_deliveries` schema."""
    return messages_df.select(
        F.coalesce("request_id", F.xxhash64("message_id")).alias("delivery_id"),
        "message_id",
        "enqueued_at",
        F.col("enqueued_at").alias("delivered_at"),
        F.lit(1).cast("bigint").alias("dequeue_count"),
        "body",
        F.lit(None).cast("boolean").alias("attempt_ok"),
    )
