"""Logging of per-batch streaming metrics: input rows, state size and duration."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from sheetwarden.sources.folders import Folder

_LOG_LINE_SCHEMA = """timestamp timestamp, level string, logger string, message string, query_id string,
    batch_id bigint, input_rows bigint, state_rows bigint, state_bytes bigint, duration_ms bigint"""
_FLUSH_SECONDS = 30


class _BatchLogger(StreamingQueryListener):
    """Logs the batch metrics that Spark already collects, so no extra data scan is needed."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._changed = threading.Condition()
        self._running: set[UUID] = set()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        with self._changed:
            self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        # Skip idle triggers, which report progress without running a batch.
        if "addBatch" not in progress.durationMs:
            return
        record = {
            "timestamp": progress.timestamp,
            "level": "INFO",
            "logger": "sheetwarden.stream",
            "message": "batch finished",
            "query_id": str(progress.id),
            "batch_id": progress.batchId,
            "input_rows": progress.numInputRows,
            "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
            "state_bytes": sum(
                state.memoryUsedBytes for state in progress.stateOperators
            ),
            "duration_ms": progress.batchDuration,
        }
        file_name = f"{progress.id}-{progress.batchId:012d}.json"
        self._folder.write_text(file_name, json.dumps(record) + "\n")

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def flush(self) -> None:
        """Wait up to `_FLUSH_SECONDS` for all running queries to terminate.

        Events arrive asynchronously but in order, so a query's termination event means that all of
        its batches have been logged.
        """
        with self._changed:
            self._changed.wait_for(lambda: not self._running, _FLUSH_SECONDS)


@contextmanager
def logging_batches(spark: SparkSession, output: str) -> Iterator[None]:
    """Write a record to `batch_log` for each batch of the streams that run within the block."""
    listener = _BatchLogger(Folder(spark, f"{output}/batch_log"))
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.flush()
        spark.streams.removeListener(listener)


def read_batch_log(spark: SparkSession, output: str) -> DataFrame:
    """Read one log record per `query_id` and `batch_id`. A replayed batch overwrites its record."""
    return spark.read.json(f"{output}/batch_log", _LOG_LINE_SCHEMA)
