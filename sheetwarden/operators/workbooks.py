"""Assemble workbook rows from decoded parts and derive views from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.operators.reports import COVER_SHEET
from sheetwarden.operators.skew import lookup_join
from sheetwarden.sources.workbooks import (
    CLOSING,
    OK,
    POSTPONED,
    ROW,
    STRING,
    UNREADABLE,
    decode_workbooks,
)
from sheetwarden.sources.workspace import materialize

_EXTRACTED_COLUMNS = [
    "file_id",
    "sheet_no",
    "sheet_name",
    "row_no",
    "cells",
    "status",
    "reason",
]
_PART_KEY = ["file_id", "part_no"]


def extract_rows(files: DataFrame) -> DataFrame:
    """Eagerly decode each non-null `workbook` into rows, with null for cells that have no value.

    A file that cannot be fully read yields a single row with the `reason`. Its `status` is
    `UNREADABLE` if it is corrupt, or `POSTPONED` after an out-of-memory error. The latter does not
    mean the file is invalid, so it must be retried and must not receive a verdict.
    """
    return assemble_rows(materialize(decode_workbooks(files)))


def assemble_rows(parts: DataFrame) -> DataFrame:
    """Convert the materialized output of `decode_workbooks` to the output of `extract_rows`."""
    kind = F.col("kind")
    has_failed = F.col("status") != OK
    if parts.where((kind == STRING) | has_failed & (F.col("part_no") > 0)).isEmpty():
        return parts.where((kind == ROW) | has_failed).select(_EXTRACTED_COLUMNS)

    completed_files = parts.where((kind == CLOSING) & ~has_failed).select("file_id")
    rows = lookup_join(
        parts.where(kind == ROW), completed_files, ["file_id"], "left_semi"
    )
    shared_strings = parts.where(kind == STRING).selectExpr(
        "file_id", "row_no AS no", "cells[0] AS text"
    )
    string_refs = rows.select(
        *_PART_KEY, F.explode(F.array_distinct("string_nos")).alias("no")
    ).dropna()
    string_maps = (
        lookup_join(string_refs, shared_strings, ["file_id", "no"], "inner")
        .groupBy(_PART_KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct("no", "text"))).alias("texts"))
    )

    def resolve_cell(cell: Column, index: Column) -> Column:
        return F.coalesce(cell, F.try_element_at("texts", F.get("string_nos", index)))

    resolved = rows.join(string_maps, _PART_KEY, "left").withColumn(
        "cells", F.transform("cells", resolve_cell)
    )
    return materialize(
        resolved.select(_EXTRACTED_COLUMNS).union(
            parts.where(has_failed).select(_EXTRACTED_COLUMNS)
        )
    )


def to_sheet_rows(extracted: DataFrame) -> DataFrame:
    """Return rows with at least one non-null cell, in the `sheet_rows` table schema."""
    has_value = F.exists("cells", lambda cell: cell.isNotNull())
    return extracted.where(has_value).select("file_id", "sheet_name", "row_no", "cells")


def to_cells(extracted: DataFrame) -> DataFrame:
    """Return one row per non-null cell, plus a placeholder at column 0 per unreadable file."""
    exploded = extracted.select(
        "*", F.posexplode_outer("cells").alias("pos", "cell_text")
    )
    return exploded.where(
        F.col("cell_text").isNotNull() | (F.col("status") == UNREADABLE)
    ).select(
        "file_id",
        "sheet_name",
        "row_no",
        F.coalesce(F.col("pos") + 1, F.lit(0)).alias("col_no"),
        "cell_text",
        "status",
        "reason",
    )


def get_unreadable_files(extracted: DataFrame) -> DataFrame:
    """Return the unreadable files and their failure reasons from extracted rows or cells."""
    return extracted.where(F.col("status") == UNREADABLE).select("file_id", "reason")


def get_postponed_files(extracted: DataFrame) -> DataFrame:
    """Return the files whose extraction ran out of memory."""
    return extracted.where(F.col("status") == POSTPONED).select("file_id")


def build_sheet_inventory(cells: DataFrame) -> DataFrame:
    """Return the cell count and dimensions of each non-empty sheet; zeros for unreadable files."""
    return cells.groupBy("file_id", "sheet_name", "status").agg(
        F.count("cell_text").alias("cell_count"),
        F.count_distinct(F.when(F.col("col_no") > 0, F.col("row_no"))).alias(
            "row_count"
        ),
        F.max("col_no").alias("last_col_no"),
    )


def measure_reports(extracted: DataFrame) -> DataFrame:
    """Return each report workbook's ordered sheet names, row and cell counts, and text length."""
    non_empty_cells = F.array_remove(F.array_compact("cells"), "")
    header_rows = (F.col("sheet_name") != COVER_SHEET).cast("int")
    sheet_stats = extracted.groupBy("file_id", "sheet_no", "sheet_name").agg(
        (F.max("row_no") - header_rows).alias("data_rows"),
        F.sum(F.size(non_empty_cells)).alias("filled_cells"),
        F.sum(F.length(F.array_join("cells", ""))).alias("text_length"),
    )
    sheet_names = F.sort_array(F.collect_list(F.struct("sheet_no", "sheet_name")))[
        "sheet_name"
    ]
    return sheet_stats.groupBy("file_id").agg(
        F.array_join(sheet_names, "/").alias("sheet_list"),
        *(
            F.sum(name).alias(name)
            for name in ("data_rows", "filled_cells", "text_length")
        ),
    )
