"""Incrementally load files, extracted rows and cleaning logs into a `DatasetStore`."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.text import strip_to_null
from sheetwarden.operators.datasets import SHEET_KEY, Datasets
from sheetwarden.operators.skew import repartition_across_cores, lookup_join
from sheetwarden.operators.workbooks import to_sheet_rows, extract_rows
from sheetwarden.sources.dataset_store import BLOCK_COLUMN, DatasetStore
from sheetwarden.sources.partitioned import PartitionRewrite, get_partition_names
from sheetwarden.sources.sinks import run_concurrently
from sheetwarden.sources.workbooks import OK, POSTPONED
from sheetwarden.sources.workspace import materialize, scratch_scope

# Status of a file that arrived without a workbook. Other files get their decoding status.
EXTRACTED = "extracted"

_FILE_COLUMNS = (
    "file_id url file_name issue_key dataset_type landed_at size_bytes workbook".split()
)
_ROW_COLUMNS = "file_id sheet_name row_no cells".split()
_LOG_ENTRY_COLUMNS = "entry_id file_id record_id column_name change_type old_value new_value reason".split()
# The subset of these columns present in a table forms its primary key and sort order.
_KEY_COLUMNS = ("file_id", "sheet_name", "row_no", "entry_id")


def load_into_store(
    store: DatasetStore, files: DataFrame, rows: DataFrame, log: DataFrame
) -> None:
    """Atomically add a batch of `dataset_files`, `sheet_rows` and `cleaning_log` to the store.

    Records may arrive out of order or more than once. Rows and log entries are quarantined until
    their file arrives. A file with a workbook gets its rows only from that workbook, and has none
    if it is unreadable. A workbook that ran out of memory is retried on each subsequent load.

    Only blocks with inserts or deletes are rewritten, so repeating a load writes nothing.
    """
    store.tables.recover()
    files, rows, log = (
        files.select(_FILE_COLUMNS),
        rows.select(_ROW_COLUMNS),
        log.select(_LOG_ENTRY_COLUMNS),
    )
    file_ids = functools.reduce(
        DataFrame.union, (df.select("file_id") for df in (files, rows, log))
    )
    store.fit_blocks(file_ids, rows)
    blocks = store.blocks_of(file_ids)
    blocks.update(store.tables.notes().get("postponed_blocks", ()))
    # Opening a table lists its blocks, so open each table only once.
    tables = {name: store.tables.read(name, blocks) for name in store.tables.names()}

    def get_table_or_empty(name: str, template: DataFrame) -> DataFrame:
        return tables.get(name, template.limit(0)).drop(BLOCK_COLUMN)

    with scratch_scope():
        existing_files = get_table_or_empty(
            "dataset_files", files.withColumn("status", F.lit(EXTRACTED))
        )
        retry_files = existing_files.where(F.col("status") == POSTPONED).select(
            _FILE_COLUMNS
        )
        new_files = materialize(
            files.join(existing_files, "file_id", "left_anti").unionByName(retry_files)
        )
        decoded = extract_rows(
            repartition_across_cores(new_files.dropna(subset="workbook"), "file_id")
        )
        files_with_status = materialize(_with_status(new_files, decoded))
        processed_files = existing_files.where(F.col("status") != POSTPONED)
        statuses = processed_files.select("file_id", "status").union(
            files_with_status.select("file_id", "status")
        )

        def release_and_join_status(
            arrivals: DataFrame, quarantine_table: str
        ) -> DataFrame:
            released = lookup_join(
                get_table_or_empty(quarantine_table, arrivals),
                new_files,
                ["file_id"],
                "left_semi",
            )
            return lookup_join(arrivals.union(released), statuses, ["file_id"])

        rows, log = release_and_join_status(
            rows, "stray_rows"
        ), release_and_join_status(log, "stray_entries")
        accepted_rows = rows.where(F.col("status") == EXTRACTED).select(_ROW_COLUMNS)
        changes = {
            "dataset_files": (files_with_status, new_files),
            "sheet_rows": (
                accepted_rows.union(to_sheet_rows(decoded)),
                new_files.limit(0),
            ),
            "cleaning_log": (
                log.where("status IS NOT NULL").select(_LOG_ENTRY_COLUMNS),
                new_files.limit(0),
            ),
            "stray_rows": (
                rows.where("status IS NULL").select(_ROW_COLUMNS),
                new_files,
            ),
            "stray_entries": (
                log.where("status IS NULL").select(_LOG_ENTRY_COLUMNS),
                new_files,
            ),
        }
        builders = (
            functools.partial(_build_rewrite, store, tables.get(name), *changes[name])
            for name in changes
        )
        rewrites = dict(
            zip(changes, run_concurrently(files.sparkSession, *builders), strict=True)
        )
        postponed_blocks = store.blocks_of(
            files_with_status.where(F.col("status") == POSTPONED)
        )
        store.tables.rewrite(
            rewrites,
            files_per_block=store.files_per_block(),
            postponed_blocks=sorted(postponed_blocks),
        )


def build_store_inventory(datasets: Datasets) -> DataFrame:
    """Return each sheet's text length and its counts of rows, cells, records and logged records."""
    sheet_stats = datasets.rows.groupBy(*SHEET_KEY).agg(
        F.count("*").alias("row_count"),
        F.max("row_no").alias("last_row_no"),
        F.sum(F.size(F.array_compact("cells"))).alias("cell_count"),
        F.sum(F.char_length(F.array_join("cells", ""))).alias("text_length"),
    )
    logged_records = datasets.cleaning_log.select(
        "file_id",
        strip_to_null("record_id").alias("record_id"),
        F.lit(True).alias("logged"),
    )
    records = (
        datasets.keyed_rows(datasets.matching())
        .select(*SHEET_KEY, "record_id")
        .distinct()
    )
    record_counts = (
        lookup_join(records, logged_records.distinct(), ["file_id", "record_id"])
        .groupBy(*SHEET_KEY)
        .agg(F.count("*").alias("records"), F.count("logged").alias("logged_records"))
    )
    sheets = datasets.sheets.select(*SHEET_KEY, "sheet").join(
        sheet_stats, list(SHEET_KEY)
    )
    return sheets.join(record_counts, list(SHEET_KEY), "left").fillna(
        0, ["records", "logged_records"]
    )


def _with_status(files: DataFrame, decoded: DataFrame) -> DataFrame:
    failures = decoded.where(F.col("status") != OK).select(
        "file_id", "status", "reason"
    )
    status = F.coalesce("status", F.when(F.isnull("workbook"), EXTRACTED).otherwise(OK))
    retry_workbook = F.when(F.col("status") == POSTPONED, F.col("workbook"))
    joined = files.join(failures, "file_id", "left")
    return joined.withColumns({"status": status, "workbook": retry_workbook})


def _build_rewrite(
    store: DatasetStore,
    table: DataFrame | None,
    arrivals: DataFrame,
    leaving: DataFrame,
) -> PartitionRewrite:
    """Build a rewrite that deletes rows of the files in `leaving` and inserts missing `arrivals`."""
    arrivals = arrivals.withColumn(BLOCK_COLUMN, store.block())
    table = arrivals.limit(0) if table is None else table
    retained = lookup_join(table, leaving.select("file_id"), ["file_id"], "left_anti")
    deletes = lookup_join(table, leaving.select("file_id"), ["file_id"], "left_semi")

    key = [column for column in _KEY_COLUMNS if column in arrivals.columns]
    inserts = materialize(arrivals.join(retained, key, "left_anti").distinct())
    affected_blocks = get_partition_names(inserts.unionByName(deletes), BLOCK_COLUMN)
    rows_to_copy = retained.where(
        f"{BLOCK_COLUMN} IN ({', '.join(filter(None, affected_blocks)) or 'NULL'})"
    )
    return PartitionRewrite(
        rows_to_copy.unionByName(inserts), BLOCK_COLUMN, affected_blocks, key
    )
