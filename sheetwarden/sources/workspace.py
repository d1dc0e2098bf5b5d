"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import weakref
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from sheetwarden.sources.folders import TemporaryFolder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_materialized_folders: weakref.WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    weakref.WeakKeyDictionary()
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the shared root and return its URI.

    It is deleted when the enclosing `scratch_scope` exits or, if there is none, when the Spark
    application ends.
    """
    return _create_temp_folder(spark, label).uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so long jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(
    rows: DataFrame, session: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch folder and read them back, optionally in another session.

    Besides truncating the lineage, a Parquet copy enables column pruning in later steps and gives
    the planner accurate size statistics.
    """
    spark = session or rows.sparkSession
    folder = _create_temp_folder(spark, "step")
    rows.write.mode("append").parquet(folder.uri, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete `materialize` results before their scope exits. They must not be read again."""
    for df in dfs:
        _materialized_folders.pop(df).remove()


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, destroying it when the enclosing `scratch_scope` exits."""
    broadcast = spark.sparkContext.broadcast(value)
    if (scope := _current_scope.get()) is not None:
        scope.callback(broadcast.destroy)
    return broadcast


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_root(spark), f"sheetwarden-{label}-")
    if (scope := _current_scope.get()) is not None:
        scope.callback(folder.remove)
    return folder
