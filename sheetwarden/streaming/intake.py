"""Streaming jobs that ingest requests and workbooks exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetwarden.operators import submissions
from sheetwarden.operators.skew import repartition_across_cores
from sheetwarden.operators.workbooks import (
    to_cells,
    extract_rows,
    get_postponed_files,
    get_unreadable_files,
)
from sheetwarden.plans.workbooks import CELL_KEY
from sheetwarden.sources.partitioned import PartitionedTables, PartitionRewrite
from sheetwarden.sources.sinks import JSON_LINES_OPTIONS, append_new
from sheetwarden.streaming.runner import process_batches, build_stream_writer

_CELL_SCHEMA = """file_id bigint, sheet_name string, row_no bigint, col_no int, cell_text string,
    reason string, status string"""


def start_intake(
    requests: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append accepted requests to the JSON folder `queue`, and rejected ones to `refusals`."""
    validated_df = submissions.validate_requests(requests)
    rejected_df = validated_df.where(F.col("status_code") != submissions.ACCEPTED)
    dfs_by_sink = {
        "queue": submissions.build_queue_messages(validated_df),
        "refusals": submissions.receipts(rejected_df),
    }
    return [
        build_stream_writer(df, output, name, interval).start(
            f"{output}/{name}", "json", **JSON_LINES_OPTIONS
        )
        for name, df in dfs_by_sink.items()
    ]


def start_workbook_ingest(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the cells of incoming workbooks to `cells`.

    The table is partitioned by batch and status, so one write stores a batch's cells and
    quarantines its unreadable files. A workbook that runs out of memory during extraction is saved
    to `postponed` and retried in each subsequent batch.
    """
    retry_tables = PartitionedTables(files.sparkSession, output, "postponed")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        retry_tables.recover()
        retry_df = retry_tables.read("postponed", like=batch_df).select(
            *batch_df.columns
        )
        pending_df = batch_df.union(retry_df.join(batch_df, "file_id", "left_anti"))
        extracted_df = extract_rows(repartition_across_cores(pending_df, "file_id"))
        batch_path = f"{output}/cells/batch={batch_id}"
        append_new(to_cells(extracted_df), batch_path, CELL_KEY, partition_by="status")
        postponed_df = get_postponed_files(extracted_df)
        if not postponed_df.union(retry_df.select("file_id")).isEmpty():
            remaining_df = pending_df.join(
                postponed_df, "file_id", "left_semi"
            ).withColumn("part", F.lit(0))
            retry_tables.rewrite(
                {"postponed": PartitionRewrite(remaining_df, "part", ["0"])}
            )

    workbooks_df = files.select("file_id", "workbook").dropna(subset="workbook")
    return process_batches(
        workbooks_df,
        build_stream_writer(workbooks_df, output, "cells", interval),
        ingest_batch,
    )


def read_landed_cells(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows committed by `start_workbook_ingest`."""
    return spark.read.schema(_CELL_SCHEMA).parquet(f"{output}/cells").drop("batch")


def read_quarantined_workbooks(spark: SparkSession, output: str) -> DataFrame:
    """Return the files that `start_workbook_ingest` could not read, with the failure reason."""
    return get_unreadable_files(read_landed_cells(spark, output))
