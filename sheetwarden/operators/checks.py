"""Validate datasets against their specs. Each check returns one row per violation.

Checks deduplicate the violations rather than the much larger input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.cells import index_of, schema_violation, value_at
from sheetwarden.functions.columns import struct_of
from sheetwarden.operators.datasets import CLEAN, DATASET_KEY, HEADER_ROW, Datasets
from sheetwarden.operators.skew import lookup_join

_CELL_KEY = (*DATASET_KEY, "sheet_name", "row_no", "column_name")
_BLANK_PROBLEM = "blank_value"


def unreadable_datasets(datasets: Datasets) -> DataFrame:
    """Return datasets with no readable rows."""
    readable_df = datasets.sheets.select("file_id").distinct()
    return datasets.files.select(*DATASET_KEY).join(readable_df, "file_id", "left_anti")


def untyped_datasets(datasets: Datasets) -> DataFrame:
    """Return readable datasets whose type has no specs."""
    spec_types_df = datasets.specs.select("dataset_type")
    return (
        lookup_join(datasets.sheets, spec_types_df, ["dataset_type"], "left_anti")
        .select(*DATASET_KEY)
        .distinct()
    )


def missing_sheets(datasets: Datasets) -> DataFrame:
    """Return each required `sheet` that has no match in a readable dataset."""
    present_df = datasets.sheets.groupBy(*DATASET_KEY).agg(
        F.collect_set("sheet").alias("present")
    )
    required_df = datasets.specs.where("is_required").select("dataset_type", "sheet")
    expected_df = lookup_join(present_df, required_df, ["dataset_type"], "inner")
    return expected_df.where(~F.array_contains("present", F.col("sheet"))).drop(
        "present"
    )


def duplicate_sheets(datasets: Datasets) -> DataFrame:
    """Return each expected `sheet` with multiple matches in a dataset, listing the matching names."""
    sheet_names = F.array_join(F.sort_array(F.collect_list("sheet_name")), "/")
    return (
        datasets.matching()
        .groupBy(*DATASET_KEY, "sheet")
        .agg(F.count("*").alias("match_count"), sheet_names.alias("sheet_list"))
        .where(F.col("match_count") > 1)
    )


def mandatory_gaps(datasets: Datasets) -> DataFrame:
    """Return missing mandatory columns and blank cells in mandatory columns."""
    missing_columns_df = (
        datasets.with_listed_columns(datasets.matching())
        .where(F.col("mandatory") & (F.col("cell_index") < 0))
        .withColumn("row_no", F.lit(HEADER_ROW))
        .select(*_CELL_KEY, F.lit("missing_column").alias("problem"))
    )
    blank_cells_df = _find_invalid_cells(datasets, F.col("mandatory")).where(
        F.col("problem") == _BLANK_PROBLEM
    )
    return blank_cells_df.select(*_CELL_KEY, "problem").unionByName(missing_columns_df)


def schema_violations(datasets: Datasets) -> DataFrame:
    """Return non-blank cells that violate their column's data type or allowed values."""
    return _find_invalid_cells(datasets, _has_value_constraint()).where(
        F.col("problem") != _BLANK_PROBLEM
    )


def _has_value_constraint() -> Column:
    return (F.col("data_type") != "text") | F.isnotnull("allowed")


def _find_invalid_cells(datasets: Datasets, column_filter: Column) -> DataFrame:
    """Return cells that violate their spec, covering at least the columns matching `column_filter`.

    Filters on `problem` are not pushed down through the aggregation. When `datasets.together` is
    set, all callers therefore share the same plan up to that point, and Spark executes it once.
    """
    value = F.col("value")
    data_type = F.col("data_type")
    mandatory = F.col("mandatory")
    violation = F.when(
        _has_value_constraint(), schema_violation(value, data_type, F.col("allowed"))
    )
    violation_details = struct_of(
        problem="problem",
        cell_text=F.when(value.isNotNull(), F.col("cell_text")),
        expected=F.when(F.col("problem") == "wrong_type", data_type),
    )
    return (
        datasets.specified_cells()
        .where(
            (mandatory | _has_value_constraint())
            if datasets.together
            else column_filter
        )
        .withColumn(
            "problem",
            F.when(value.isNotNull(), violation).when(mandatory, _BLANK_PROBLEM),
        )
        .dropna(subset="problem")
        .groupBy(*_CELL_KEY)
        .agg(F.collect_set(violation_details).alias("faults"))
        .select(*_CELL_KEY, F.inline_outer("faults"))
    )


def repeated_keys(datasets: Datasets) -> DataFrame:
    """Return all rows whose `key_value` is duplicated in their sheet, including the first occurrence."""
    key_cols = [*DATASET_KEY, "sheet_name", "record_id"]
    keyed_df = datasets.keyed_rows(datasets.matching()).select(*key_cols, "row_no")
    # Nearly all keys are unique, and prefiltering on their hashes eliminates those much more cheaply.
    key_hash = F.xxhash64(*key_cols)
    duplicate_hashes_df = (
        keyed_df.groupBy(key_hash.alias("fingerprint"))
        .agg((F.min("row_no") < F.max("row_no")).alias("in_several_rows"))
        .where("in_several_rows")
    )
    candidates_df = lookup_join(
        keyed_df,
        duplicate_hashes_df,
        ["fingerprint"],
        "left_semi",
        {"fingerprint": key_hash},
    )
    deduplicated_df = candidates_df.distinct()
    duplicate_keys_df = (
        deduplicated_df.groupBy(*key_cols)
        .agg(F.count("*").alias("occurrences"), F.min("row_no").alias("first_row_no"))
        .where(F.col("occurrences") > 1)
    )
    return lookup_join(
        deduplicated_df, duplicate_keys_df, key_cols, "inner"
    ).withColumnRenamed("record_id", "key_value")


def orphan_rows(datasets: Datasets) -> DataFrame:
    """Return child sheet rows whose `parent_id` matches no record in the dataset's only clean sheet."""
    clean_sheets_df = datasets.sole_sheets(CLEAN).where(F.col("key_index") >= 0)
    parents_df = datasets.keyed_rows(clean_sheets_df).select(
        *DATASET_KEY, F.col("record_id").alias("parent_id")
    )
    child_sheets_df = lookup_join(
        datasets.sheets.where(F.col("parent_index") >= 0),
        clean_sheets_df,
        DATASET_KEY,
        "left_semi",
    )
    children_df = (
        datasets.data_rows(child_sheets_df)
        .select(
            *DATASET_KEY,
            "sheet_name",
            "row_no",
            value_at("parent_index").alias("parent_id"),
        )
        .dropna(subset="parent_id")
    )
    return lookup_join(
        children_df, parents_df.distinct(), [*DATASET_KEY, "parent_id"], "left_anti"
    ).distinct()


def roster_mismatches(
    datasets: Datasets, size_column: str = "hh_size", roster: str = "roster"
) -> DataFrame:
    """Return clean records whose `stated_size` is a valid count that differs from `roster_rows`."""
    sheet_pairs_df = datasets.with_one_sheet_for(CLEAN, roster).where(
        F.col(roster)["parent_index"] >= 0
    )
    clean_sheets_df = (
        sheet_pairs_df.select(f"{CLEAN}.*")
        .withColumn("size_index", index_of("header", size_column))
        .where(F.col("size_index") >= 0)
    )
    stated_size = F.col("stated_size")
    stated_sizes_df = (
        datasets.records(
            clean_sheets_df,
            sheet_name=F.col("sheet_name"),
            stated_size=value_at("size_index"),
        )
        .where(stated_size.rlike(r"^\d{1,9}\z"))
        .withColumn("stated_size", stated_size.try_cast("bigint"))
    )
    roster_counts_df = (
        datasets.data_rows(sheet_pairs_df.select(f"{roster}.*"))
        .groupBy(value_at("parent_index").alias("record_id"), *DATASET_KEY)
        .agg(F.count_distinct("row_no").alias("roster_rows"))
    )
    joined_df = stated_sizes_df.join(
        roster_counts_df, ["record_id", *DATASET_KEY], "left"
    ).fillna({"roster_rows": 0})
    return joined_df.where(stated_size != F.col("roster_rows"))
