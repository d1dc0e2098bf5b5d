"""Reconcile raw data, clean data and a team's cleaning log.

Records are shuffled whole, as arrays. Only records that differ or have log entries are then
exploded into cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.cells import index_of, value_at
from sheetwarden.functions.columns import struct_of
from sheetwarden.functions.text import folded, strip_to_null
from sheetwarden.operators.datasets import CLEAN, DATASET_KEY, RAW, SHEET_KEY, Datasets
from sheetwarden.operators.skew import lookup_join, get_latest_per_key

# Put the most selective column first to make sorting on this key cheap.
_RECORD_KEY = ["record_id", *DATASET_KEY]


def get_logged_records(log_df: DataFrame, *change_types: str) -> DataFrame:
    """Return the distinct `(file_id, record_id)` pairs with a log entry in `change_types`."""
    return (
        _filter_log_entries(log_df, *change_types)
        .select("file_id", "record_id")
        .distinct()
    )


def get_latest_changes(log_df: DataFrame) -> DataFrame:
    """Return the latest logged change for each cell, with its stripped `logged_value`."""
    cell_key = ["file_id", "record_id", "column_name"]
    changes_df = _filter_log_entries(log_df, "change").withColumns(
        {
            "column_name": folded("column_name"),
            "logged_value": strip_to_null("new_value"),
        }
    )
    latest_df = get_latest_per_key(
        changes_df.dropna(subset="column_name"), cell_key, ["entry_id"]
    )
    return latest_df.select(*cell_key, "logged_value")


def _filter_log_entries(log_df: DataFrame, *change_types: str) -> DataFrame:
    filtered_df = log_df.where(folded("change_type").isin(*change_types))
    return filtered_df.withColumn("record_id", strip_to_null("record_id")).dropna(
        subset="record_id"
    )


def with_shared_columns(pairs_df: DataFrame) -> DataFrame:
    """Add `columns`, the column names common to the `before` and `after` sheet structs."""
    shared_columns = F.array_intersect(F.array_compact("before.header"), "after.header")
    return pairs_df.withColumn("columns", shared_columns)


def align_records(
    datasets: Datasets, pairs_df: DataFrame, pair_key: Sequence[str]
) -> DataFrame:
    """Match records by ID across each sheet pair returned by `with_shared_columns`.

    `before` and `after` hold the record's cells in the shared columns, or null if the record is
    missing from that sheet. A single aggregation selects and pairs each ID's first row on each side.
    """

    def build_side_struct(side: str) -> Column:
        sheet = F.col(side)
        return struct_of(
            **{field: sheet[field] for field in (*SHEET_KEY, "blocks", "key_index")},
            side=F.lit(side),
            indexes=F.transform(
                "columns", lambda column: index_of(sheet["header"], column)
            ),
        )

    def get_first_row(side: str) -> Column:
        return F.min_by("shared", F.when(F.col("side") == side, F.col("row_no"))).alias(
            side
        )

    sides = ("before", "after")
    sheets_df = pairs_df.select(
        F.struct(*pair_key).alias("pair"),
        F.inline(F.array(*map(build_side_struct, sides))),
    )
    shared_cells = F.transform("indexes", lambda index: F.get("cells", index)).alias(
        "shared"
    )
    return (
        datasets.keyed_rows(sheets_df)
        .select("pair.*", "record_id", "side", "row_no", shared_cells)
        .groupBy("record_id", *pair_key)
        .agg(*map(get_first_row, sides))
    )


def _pair_raw_and_clean_sheets(datasets: Datasets) -> DataFrame:
    pairs_df = datasets.with_one_sheet_for(RAW, CLEAN)
    return with_shared_columns(
        pairs_df.withColumnsRenamed({RAW: "before", CLEAN: "after"})
    )


def _get_indexed_changes(datasets: Datasets, columns_df: DataFrame) -> DataFrame:
    """Return each cell's latest change with its column's `index` in the dataset's `columns`."""
    changes_df = lookup_join(
        get_latest_changes(datasets.cleaning_log), columns_df, ["file_id"], "inner"
    )
    return changes_df.withColumn("index", index_of("columns", F.col("column_name")))


def _group_edits_by_record(changes_df: DataFrame) -> DataFrame:
    """Collect each record's changes into a map keyed by column index, bounded by the sheet width."""
    edits = F.map_from_entries(F.collect_list(F.struct("index", "logged_value")))
    return (
        changes_df.where(F.col("index") >= 0)
        .groupBy(*_RECORD_KEY)
        .agg(edits.alias("edits"))
    )


def _is_logged() -> Column:
    return F.map_contains_key("edits", F.col("index")).eqNullSafe(True)


def _logged_value() -> Column:
    return F.try_element_at("edits", "index")


def log_discrepancies(datasets: Datasets) -> DataFrame:
    """Return cells where the cleaning log disagrees with the diff between raw and clean data.

    `problem` is `unlogged` for a change missing from the log, `not_applied` for a logged change
    missing from the clean data, or `no_target` if the logged record or column is not in both sheets.
    """
    pairs_df = _pair_raw_and_clean_sheets(datasets)
    columns_df = pairs_df.select(*DATASET_KEY, "columns")
    changes_df = _get_indexed_changes(datasets, columns_df)
    candidates_df = (
        align_records(datasets, pairs_df, DATASET_KEY)
        .dropna(subset=["before", "after"])
        .join(_group_edits_by_record(changes_df), _RECORD_KEY, "full")
        .where(F.col("edits").isNotNull() | (F.col("before") != F.col("after")))
    )
    raw_value = F.col("raw_value")
    clean_value = F.col("clean_value")
    logged_value = F.col("logged_value")
    problem = (
        F.when(~_is_logged(), F.when(~raw_value.eqNullSafe(clean_value), "unlogged"))
        .when(F.col("after").isNull(), "no_target")
        .when(~logged_value.eqNullSafe(clean_value), "not_applied")
    )
    discrepancies_df = (
        lookup_join(candidates_df, columns_df, DATASET_KEY, "inner")
        .select("*", F.posexplode_outer("columns").alias("index", "column_name"))
        .where(
            _is_logged() | ~F.get("before", "index").eqNullSafe(F.get("after", "index"))
        )
        .withColumns(
            {
                "raw_value": value_at("index", "before"),
                "clean_value": value_at("index", "after"),
                "logged_value": _logged_value(),
            }
        )
        .select(
            *_RECORD_KEY,
            "column_name",
            problem.alias("problem"),
            raw_value,
            clean_value,
            logged_value,
        )
        .dropna(subset="problem")
    )
    unmatched_changes_df = changes_df.where(F.col("index") < 0).select(
        *_RECORD_KEY, "column_name", F.lit("no_target").alias("problem"), logged_value
    )
    return discrepancies_df.unionByName(unmatched_changes_df, allowMissingColumns=True)


def removal_discrepancies(datasets: Datasets) -> DataFrame:
    """Return records whose presence in the raw and clean sheets is inconsistent with logged removals."""
    pairs_df = datasets.with_one_sheet_for(RAW, CLEAN).where(
        F.least(f"{RAW}.key_index", f"{CLEAN}.key_index") >= 0
    )
    rows_df = datasets.keyed_rows(pairs_df.select(F.inline(F.array(RAW, CLEAN))))
    removals_df = lookup_join(
        _filter_log_entries(datasets.cleaning_log, "remove"),
        pairs_df.select(*DATASET_KEY),
        ["file_id"],
        "inner",
    )
    record_sources_df = rows_df.select(*_RECORD_KEY, "sheet").union(
        removals_df.select(*_RECORD_KEY, F.lit("log"))
    )
    in_raw, in_clean, in_log = (
        F.bool_or(F.col("sheet") == source) for source in (RAW, CLEAN, "log")
    )
    problem = (
        F.when(in_log & in_clean, "not_removed")
        .when(in_log & ~in_raw, "unknown_record")
        .when(~in_log & ~in_clean, "unlogged_removal")
        .when(~in_log & ~in_raw, "added")
    )
    return (
        record_sources_df.groupBy(*_RECORD_KEY)
        .agg(problem.alias("problem"))
        .dropna(subset="problem")
    )


def replay_log(datasets: Datasets) -> DataFrame:
    """Apply the cleaning log to the raw data, returning one row per cell of each remaining record."""
    raw_sheets_df = datasets.sole_sheets(RAW)
    headers_df = raw_sheets_df.select(*DATASET_KEY, F.col("header").alias("columns"))
    removals_df = lookup_join(
        _filter_log_entries(datasets.cleaning_log, "remove"),
        headers_df,
        ["file_id"],
        "inner",
    )
    records_df = (
        datasets.records(raw_sheets_df, header=F.col("header"), cells=F.col("cells"))
        .join(removals_df.groupBy(*_RECORD_KEY).count(), _RECORD_KEY, "left_anti")
        .join(
            _group_edits_by_record(_get_indexed_changes(datasets, headers_df)),
            _RECORD_KEY,
            "left",
        )
    )
    cell_text = F.when(_is_logged(), _logged_value()).otherwise(value_at("index"))
    return (
        records_df.select(
            "*", F.posexplode_outer("header").alias("index", "column_name")
        )
        .dropna(subset="column_name")
        .select(
            "file_id",
            "record_id",
            "column_name",
            cell_text.alias("cell_text"),
            _is_logged().alias("logged"),
        )
    )
