"""Append-only file sinks, with key-based deduplication for idempotent reruns."""

from __future__ import annotations

import contextvars
import uuid
import weakref
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sheetwarden.sources.folders import Folder

# By default, Spark's JSON writer omits nulls and truncates timestamps to milliseconds.
JSON_LINES_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_MAX_CONCURRENT_ACTIONS = 16
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_observer_sessions: weakref.WeakKeyDictionary[SparkSession, SparkSession] = (
    weakref.WeakKeyDictionary()
)


def append(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Append to the table at `path`, creating it if missing.

    For JSON Lines, `compression` is ignored unless it is gzip, which all log readers support.
    """
    options = dict(JSON_LINES_OPTIONS) if fmt == "json" else {}
    if compression and (fmt != "json" or compression == "gzip"):
        options["compression"] = compression
    df.write.save(path, fmt, mode="append", partitionBy=partition_by, **options)


def append_with_metrics(
    df: DataFrame,
    path: str,
    aggregates: Sequence[Column],
    fmt: str = "parquet",
    compression: str | None = None,
) -> dict[str, Any]:
    """Append `df` and return the named `aggregates` observed during the write."""
    # In Spark 4.1, a session that has used an Observation is no longer serialisable, which breaks
    # models fitted in it later. Run the observed write in a separate session instead.
    spark = df.sparkSession
    view_name = f"measured_{uuid.uuid4().hex}"
    observation = Observation()
    if spark not in _observer_sessions:
        _observer_sessions[spark] = spark.newSession()
    observer_session = _observer_sessions[spark]
    observer_session.conf.set(
        _SHUFFLE_PARTITIONS_KEY, spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )
    df.createGlobalTempView(view_name)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        observed_df = observer_session.table(f"{database}.{view_name}").observe(
            observation, *aggregates
        )
        append(observed_df, path, fmt, compression=compression)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    return observation.get


def append_new(
    df: DataFrame,
    path: str,
    key_columns: Sequence[str],
    fmt: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Append only the rows whose key is not already in the table.

    `key_columns` must uniquely identify a row. A rerun after a failure then writes exactly the
    rows that the failed write did not commit.
    """
    append(filter_new_rows(df, path, key_columns, fmt), path, fmt, partition_by)


def filter_new_rows(
    df: DataFrame, path: str, key_columns: Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """Return the rows whose key is not in the table at `path`, using a null-safe anti join."""
    if not Folder(df.sparkSession, path).has_data():
        return df
    stored_keys_df = read_table_like(df.select(*key_columns), path, fmt).select(
        F.struct(*key_columns).alias("_stored")
    )
    return df.join(
        stored_keys_df, F.struct(*key_columns) == F.col("_stored"), "left_anti"
    )


def read_table_like(
    template_df: DataFrame, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Read the full table at `path` using the schema of `template_df`."""
    return template_df.sparkSession.read.load(path, fmt, template_df.schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
