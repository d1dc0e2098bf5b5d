"""Detect duplicate keys while dataset rows are still arriving, using two chained streams.

A sheet's key column is only known once its header has arrived. The first stream extracts the keys
and buffers rows that arrive before their header in a table. A stream-stream join could buffer them
instead, but it would keep full rows in state indefinitely and put all rows of a sheet in one
partition. The second stream counts the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetwarden.functions.cells import value_at
from sheetwarden.operators.datasets import (
    HEADER_ROW,
    SHEET_KEY,
    Datasets,
    lookup_by_block,
    sheet_block_key,
)
from sheetwarden.sources.folders import Folder
from sheetwarden.sources.keyed import KeyedTable, TableFamily
from sheetwarden.sources.sinks import append
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize
from sheetwarden.streaming.runner import (
    process_batches,
    upsert_updates,
    build_stream_writer,
)

_GROUP_KEY = [*SHEET_KEY, "key_value"]
_KEYED_ROW_SCHEMA = "file_id bigint, sheet_name string, row_no bigint, key_value string"


def start_key_extraction(
    rows: DataFrame, warehouse: Warehouse, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the key of every incoming data row to `row_keys`, with at-least-once semantics.

    A file and its specs must be in the warehouse by the time its headers arrive. `headers` stores
    each sheet's `key_index` (null while unknown), and `parked_rows` stores only the rows still
    waiting for one. A batch reads and rewrites only the buckets that contain its sheets.
    """
    tables = TableFamily(warehouse.spark, output, head="headers", key=SHEET_KEY)

    def extract_keys(batch_df: DataFrame, batch_id: int) -> None:
        header_rows_df = batch_df.where(F.col("row_no") == HEADER_ROW)
        new_sheets_df = Datasets.open(
            warehouse.with_tables(sheet_rows=header_rows_df)
        ).sheets
        new_headers_df = new_sheets_df.select(
            *SHEET_KEY, F.coalesce("key_index", F.lit(-1)).alias("key_index")
        )
        affected_df = batch_df.select(*SHEET_KEY).distinct()
        all_df = (
            tables.rows_for(affected_df, like=new_headers_df)
            .union(new_headers_df)
            .unionByName(affected_df, True)
        )
        sheets_df = materialize(
            all_df.groupBy(*SHEET_KEY).agg(F.max("key_index").alias("key_index"))
        )

        buffered_df = tables.rows_for(sheets_df, like=batch_df, table="parked_rows")
        data_rows_df = batch_df.where(F.col("row_no") > HEADER_ROW).unionByName(
            buffered_df
        )
        keyed_df = _select_key_or_pending_row(
            lookup_by_block(data_rows_df, sheets_df, "inner")
        )
        keyed_df = materialize(keyed_df, compression="zstd")
        row_keys_df = keyed_df.select(*SHEET_KEY, "row_no", "key_value").dropna()
        append(row_keys_df, f"{output}/row_keys", compression="zstd")
        tables.replace(
            headers=sheets_df,
            parked_rows=keyed_df.where("waits").select(*batch_df.columns),
        )

    return process_batches(
        rows, build_stream_writer(rows, output, "row_keys", interval), extract_keys
    )


def _select_key_or_pending_row(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping only `key_value`, or all columns if the header is pending (`waits`)."""
    is_pending = F.isnull("key_index")
    payload_cols = df.drop(*SHEET_KEY, "row_no", "key_index").columns
    projected_df = df.select(
        sheet_block_key().alias("place"),
        "row_no",
        value_at("key_index").alias("key_value"),
        is_pending.alias("waits"),
        *(F.when(is_pending, F.col(name)).alias(name) for name in payload_cols),
    )
    return (
        projected_df.distinct()
        .select("place.*", "row_no", "key_value", "waits", *payload_cols)
        .drop("block")
    )


def get_duplicate_keys_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of keys seen so far in two or more rows of the same sheet."""
    return KeyedTable(spark, output, "repeated_keys", _GROUP_KEY)


def start_key_counting(
    spark: SparkSession, output: str, interval: str | None = None
) -> StreamingQuery:
    """Stream `row_keys` and upsert duplicate keys into `repeated_keys`, counting every row once."""
    Folder(spark, f"{output}/row_keys").create()
    duplicates_df = (
        spark.readStream.load(f"{output}/row_keys", "parquet", _KEYED_ROW_SCHEMA)
        .distinct()
        .groupBy(*_GROUP_KEY)
        .agg(
            F.count("*").alias("occurrences"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
        .where(F.col("occurrences") > 1)
    )
    table = get_duplicate_keys_table(spark, output)
    return upsert_updates(
        build_stream_writer(duplicates_df, output, "repeated_keys", interval), table
    )
