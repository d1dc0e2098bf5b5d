"""Infer specs from the contents of the types and sheets identified by `spec_grouping`.

Real files contain dirty data, so each inference uses a threshold instead of requiring a 100% match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwarden.analytics.profiling import sheet_columns, value_counts
from sheetwarden.functions.cells import TYPE_CHECKS
from sheetwarden.functions.columns import first_match
from sheetwarden.operators.datasets import SHEET_KEY, Datasets
from sheetwarden.operators.skew import lookup_join
from sheetwarden.sources.workspace import materialize

_SPEC_KEY = ["dataset_type", "sheet"]
_COLUMN_KEY = [*_SPEC_KEY, "column_name"]
# Placeholders for missing answers. Never proposed as allowed values, regardless of frequency.
_NULL_PLACEHOLDERS = ("n/a", "na", "#n/a", "null", "-", "?", "-99")


@dataclass(frozen=True)
class ProposalThresholds:
    """Minimum fractions used to infer a spec.

    Attributes:
        nearly_all: Fraction of files needed to mark a sheet as required; of cells to mark a column
            as mandatory, infer its type or restrict it to allowed values; and of distinct cells to
            treat it as a key.
        allowed_value: Fraction of a column's cells that a value must account for to be allowed.
            This also bounds the number of allowed values.
        parent: Fraction of a column's values that must match keys in another sheet of the same
            file for it to be treated as a foreign key to a parent record.
    """

    nearly_all: float = 0.9
    allowed_value: float = 0.01
    parent: float = 0.5


def propose_columns(
    datasets: Datasets,
    assigned_sheets: DataFrame,
    thresholds: ProposalThresholds = ProposalThresholds(),
) -> DataFrame:
    """Return one row per column of the sheets from `assign_sheets`, with column and sheet proposals.

    All columns are included, however rare. The column appears in `sheets_with_column` out of
    `sheets_seen` sheets, and the sheet appears in `files_with_sheet` out of `type_files` files.
    """
    sheets = materialize(
        assigned_sheets.withColumnRenamed("proposed_type", "dataset_type")
    )
    rows = materialize(lookup_join(datasets.rows, sheets, SHEET_KEY, "left_semi"))
    columns = materialize(lookup_join(sheet_columns(rows), sheets, SHEET_KEY, "inner"))
    sheet_value_counts = materialize(
        lookup_join(value_counts(rows), columns, [*SHEET_KEY, "index"], "inner")
    )
    value_totals = sheet_value_counts.groupBy(*_COLUMN_KEY, "value").agg(
        F.sum("count").alias("cells"), F.count("*").alias("holders")
    )
    column_stats = columns.groupBy(*_COLUMN_KEY).agg(
        F.count("*").alias("sheets_with_column"),
        F.sum("data_rows").alias("data_rows"),
        F.avg("index").alias("usual_place"),
    )

    def meets_threshold(count_col: str, total_col: str) -> Column:
        return F.col(count_col) >= thresholds.nearly_all * F.greatest(
            total_col, F.lit(1)
        )

    is_mandatory = meets_threshold(
        "sheets_with_column", "sheets_seen"
    ) & meets_threshold("filled", "data_rows")
    is_candidate_key = is_mandatory & meets_threshold("distinct_in_sheets", "filled")
    position_window = Window.partitionBy(*_SPEC_KEY).orderBy(
        "usual_place", "column_name"
    )
    proposed_columns = materialize(
        lookup_join(
            column_stats, _propose_sheets(sheets, thresholds), _SPEC_KEY, "inner"
        )
        .join(_infer_column_types(value_totals, thresholds), _COLUMN_KEY, "left")
        .fillna({"filled": 0, "distinct_in_sheets": 0, "data_type": "text"})
        .withColumn(
            "is_key",
            is_candidate_key
            & (F.count_if(is_candidate_key).over(position_window) == 1),
        )
    )
    is_foreign_key = F.col("foreign_keys") >= thresholds.parent * F.greatest(
        "distinct_in_sheets", F.lit(1)
    )
    return (
        proposed_columns.join(
            _count_foreign_key_matches(sheet_value_counts, proposed_columns),
            _COLUMN_KEY,
            "left",
        )
        .fillna({"foreign_keys": 0})
        .select(
            *_SPEC_KEY,
            "aliases",
            "is_required",
            F.row_number().over(position_window).alias("column_no"),
            "column_name",
            "is_key",
            (
                is_foreign_key & (F.count_if(is_foreign_key).over(position_window) == 1)
            ).alias("is_parent"),
            "data_type",
            is_mandatory.alias("mandatory"),
            F.when(~F.col("is_key") & ~is_foreign_key, F.col("allowed")).alias(
                "allowed"
            ),
            *("sheets_with_column", "sheets_seen", "files_with_sheet", "type_files"),
        )
    )


def with_proposed_types(files: DataFrame, assigned_sheets: DataFrame) -> DataFrame:
    """Return `dataset_files` with `dataset_type` replaced by the type from `assign_sheets`, if any."""
    proposed_types = assigned_sheets.select("file_id", "proposed_type").distinct()
    dataset_type = F.coalesce("proposed_type", "dataset_type")
    joined = files.join(proposed_types, "file_id", "left")
    return joined.withColumn("dataset_type", dataset_type).select(*files.columns)


def to_dataset_specs(proposed_columns: DataFrame) -> DataFrame:
    """Convert proposed columns to the `dataset_specs` table schema for use in validation."""
    spec = F.struct("column_name", "data_type", "mandatory", "allowed").alias("spec")
    ordered_specs = F.sort_array(F.collect_list(F.struct("column_no", spec)))["spec"]
    spec_id = F.xxhash64(*_SPEC_KEY).alias("spec_id")
    return proposed_columns.groupBy(spec_id, *_SPEC_KEY, "aliases", "is_required").agg(
        F.max(F.when(F.col("is_key"), F.col("column_name"))).alias("key_column"),
        F.max(F.when(F.col("is_parent"), F.col("column_name"))).alias("parent_column"),
        ordered_specs.alias("column_specs"),
    )


def _count_foreign_key_matches(
    sheet_value_counts: DataFrame, proposed_columns: DataFrame
) -> DataFrame:
    """Count the values in each non-key column that match a key in another sheet of the same file."""
    with_key_flag = lookup_join(
        sheet_value_counts,
        proposed_columns.select(*_COLUMN_KEY, "is_key"),
        _COLUMN_KEY,
        "inner",
    )
    key_sheets = F.collect_set("sheet").alias("homes")
    keys = with_key_flag.where("is_key").groupBy("file_id", "value").agg(key_sheets)
    matches = lookup_join(
        with_key_flag.where("NOT is_key"), keys, ["file_id", "value"], "inner"
    )
    cross_sheet_matches = matches.where(F.col("homes") != F.array("sheet"))
    return cross_sheet_matches.groupBy(*_COLUMN_KEY).agg(
        F.count("*").alias("foreign_keys")
    )


def _propose_sheets(sheets: DataFrame, thresholds: ProposalThresholds) -> DataFrame:
    type_file_counts = sheets.groupBy("dataset_type").agg(
        F.count_distinct("file_id").alias("type_files")
    )
    sheet_stats = sheets.groupBy(*_SPEC_KEY).agg(
        F.count("*").alias("sheets_seen"),
        F.count_distinct("file_id").alias("files_with_sheet"),
        F.sort_array(F.collect_set("alias")).alias("aliases"),
    )
    is_required = F.col("files_with_sheet") >= thresholds.nearly_all * F.col(
        "type_files"
    )
    return lookup_join(sheet_stats, type_file_counts, ["dataset_type"]).withColumn(
        "is_required", is_required
    )


def _infer_column_types(
    value_totals: DataFrame, thresholds: ProposalThresholds
) -> DataFrame:
    """Infer each column's narrowest type that meets the threshold, and allowed values if categorical."""
    cell_count = F.sum("cells")
    type_conditions = [
        (
            F.sum(F.when(type_check(F.col("value")), F.col("cells")))
            >= thresholds.nearly_all * cell_count,
            type_name,
        )
        for type_name, type_check in TYPE_CHECKS.items()
    ]
    column_profiles = value_totals.groupBy(*_COLUMN_KEY).agg(
        cell_count.alias("filled"),
        F.sum("holders").alias("distinct_in_sheets"),
        first_match(type_conditions, default="text").alias("data_type"),
    )
    is_frequent = F.col("cells") >= F.greatest(
        thresholds.allowed_value * F.col("filled"), F.lit(2)
    )
    most_common_spelling = F.max_by("value", F.struct("cells", "value"))
    categories = (
        lookup_join(
            value_totals,
            column_profiles.where(F.col("data_type") == "text"),
            _COLUMN_KEY,
            "inner",
        )
        .where(is_frequent & ~F.lower("value").isin(*_NULL_PLACEHOLDERS))
        .groupBy(*_COLUMN_KEY, "filled", F.lower("value"))
        .agg(cell_count.alias("cells"), most_common_spelling.alias("value"))
        .groupBy(*_COLUMN_KEY, "filled")
        .agg(
            cell_count.alias("covered"),
            F.sort_array(F.collect_list("value")).alias("allowed"),
        )
        .where(F.col("covered") >= thresholds.nearly_all * F.col("filled"))
    )
    return column_profiles.join(
        categories.select(*_COLUMN_KEY, "allowed"), _COLUMN_KEY, "left"
    )
