"""Jobs that land, load and extract submitted workbook files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.operators.resolution import size_status
from sheetwarden.operators.skew import repartition_across_cores
from sheetwarden.operators.workbooks import (
    to_cells,
    extract_rows,
    get_postponed_files,
    get_unreadable_files,
)
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.sources.files import load_file, save_file, build_workbook_path
from sheetwarden.sources.sinks import (
    append,
    append_new,
    run_concurrently,
    filter_new_rows,
    read_table_like,
)
from sheetwarden.sources.workspace import scratch_scope

CELL_KEY = ("file_id", "sheet_name", "row_no", "col_no")


def land_workbooks(files: DataFrame, output: str) -> DataFrame:
    """Write each stored workbook under `workbooks` and record all files in `manifest`.

    Returns the manifest, where `path` is null for files without content. A rerun skips files that
    are already in the manifest.
    """
    path = build_workbook_path(files.sparkSession, f"{output}/workbooks", "file_id")
    manifest = (
        repartition_across_cores(
            filter_new_rows(files, f"{output}/manifest", ["file_id"]), "file_id"
        )
        .withColumn("path", F.when(F.col("workbook").isNotNull(), path))
        .withColumn("landed_bytes", save_file("path", "workbook"))
        .drop("workbook")
    )
    append(manifest, f"{output}/manifest")
    return read_table_like(manifest, f"{output}/manifest")


def load_landed_workbooks(
    manifest: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Add each file's size `status` and load the bytes of `accepted` files into `workbook`."""
    accepted_path = F.when(F.col("status") == "accepted", F.col("path"))
    return (
        repartition_across_cores(manifest, "file_id")
        .withColumn("status", size_status(options))
        .withColumn("workbook", load_file(accepted_path))
    )


def scan_drop_folder(
    spark: SparkSession, path: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Read the .xlsx files under a folder with no manifest. `workbook` is null for oversized files."""
    binary_files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.xlsx"
    )
    within_limit = F.col("length") <= options.max_file_bytes
    files = binary_files.where(within_limit).unionByName(
        binary_files.where(~within_limit).drop("content"), True
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("url"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        F.col("length").alias("size_bytes"),
        F.col("content").alias("workbook"),
    ).withColumn("status", size_status(options))


def run_workbook_ingest(files: DataFrame, output: str) -> DataFrame:
    """Extract all workbooks into `cells` and return it. Record unreadable files in `quarantine`.

    `finished` is written last, and a rerun skips the files listed there. A file that runs out of
    memory is not written to any table, so a rerun retries it.
    """
    pending = filter_new_rows(
        files.dropna(subset="workbook"), f"{output}/finished", ["file_id"]
    )
    with scratch_scope():
        extracted = extract_rows(repartition_across_cores(pending, "file_id"))
        cells = to_cells(extracted)
        run_concurrently(
            files.sparkSession,
            lambda: append_new(cells, f"{output}/cells", CELL_KEY),
            lambda: append_new(
                get_unreadable_files(extracted), f"{output}/quarantine", ["file_id"]
            ),
        )
        finished = pending.join(get_postponed_files(extracted), "file_id", "left_anti")
        append(finished.select("file_id"), f"{output}/finished")
    return read_table_like(cells, f"{output}/cells")
