"""Helpers for running streaming queries and replaying input tables through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sheetwarden.sources.folders import Folder
from sheetwarden.sources.keyed import KeyedTable
from sheetwarden.sources.sinks import append
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)

StartedQueries = StreamingQuery | list[StreamingQuery]


def build_stream_writer(
    df: DataFrame, output: str, name: str, interval: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints under `output`.

    With an `interval` such as `1 minute`, the query runs until stopped. Otherwise, it processes all
    available data and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.trigger(**trigger).option(
        "checkpointLocation", f"{output}/progress/{name}"
    )


def upsert_updates(writer: DataStreamWriter, table: KeyedTable) -> StreamingQuery:
    """Upsert the updates of a streaming aggregate into `table`. Replaying a batch is idempotent."""
    return (
        writer.outputMode("update")
        .foreachBatch(lambda batch_df, _: table.upsert(batch_df))
        .start()
    )


def process_batches(
    df: DataFrame, writer: DataStreamWriter, batch_fn: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Run `batch_fn` on each micro-batch of `df`. It must be idempotent, as batches can be replayed."""
    spark = df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Use the original session: a stateful stream's session disables AQE and its skew handling.
        with scratch_scope():
            batch_fn(materialize(batch_df, spark, compression="zstd"), batch_id)

    return writer.foreachBatch(run_batch).start()


def await_all(queries: StartedQueries) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries) if isinstance(queries, list) else [queries]
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in running:
            query.stop()


def replay_table(
    warehouse: Warehouse,
    table: str,
    start_job: Callable[[DataFrame], StartedQueries],
    fmt: str = "parquet",
    num_batches: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Replay a single input table through a streaming job. See `replay_tables`."""
    df = warehouse.scan(table)
    replay_tables(warehouse.spark, [df], start_job, fmt, num_batches, state_partitions)


def replay_tables(
    spark: SparkSession,
    tables: Sequence[DataFrame],
    start_job: Callable[..., StartedQueries],
    fmt: str = "parquet",
    num_batches: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Pass each table to `start_job` as a stream, to backfill a job's outputs or test it.

    Rows are assigned to batches round-robin, so most arrive late and duplicates are spread across
    batches. The job stops after each batch and then resumes from its checkpoint.

    Each state partition commits a file per batch, and the partition count is fixed on first start.
    If `state_partitions` is set, the streams run in a new session with that many shuffle partitions.
    """
    if state_partitions:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", state_partitions)

    def land_batch(df: DataFrame, folder: str, batch_no: int) -> DataFrame:
        staging_folder = Folder(spark, f"{folder}/waiting/turn={batch_no}")
        if not staging_folder.has_data():
            append(df.limit(0), staging_folder.uri, fmt)
        staging_folder.move_to(f"{folder}/landed/{batch_no}")
        return spark.readStream.load(
            f"{folder}/landed", fmt, df.schema, recursiveFileLookup=True
        )

    with scratch_scope():
        sources = [(df, create_scratch_folder(spark, "replay")) for df in tables]
        batch_no_col = F.pmod(F.monotonically_increasing_id(), F.lit(num_batches))
        for df, folder in sources:
            Folder(spark, f"{folder}/landed").create()
            batched_df = df.withColumn("turn", batch_no_col)
            append(
                batched_df,
                f"{folder}/waiting",
                fmt,
                partition_by="turn",
                compression="zstd",
            )
        for batch_no in range(num_batches):
            await_all(start_job(*(land_batch(*source, batch_no) for source in sources)))
