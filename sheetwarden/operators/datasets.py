"""Match the sheets of datasets under validation to their specs, and provide access to their rows.

Spreadsheet rows are kept as arrays of cells. Header-dependent lookups are resolved to cell indexes
once per sheet and then joined to the rows. The join key is the sheet plus a row block id, which
avoids skew by spreading a large sheet over many tasks without adding overhead for small sheets.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.cells import index_of, value_at
from sheetwarden.functions.columns import let, evaluate_once, cached_expression
from sheetwarden.functions.text import folded, strip_to_null
from sheetwarden.operators.skew import lookup_join
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize

# A file may be validated as several types, so a dataset is keyed by both file and type.
DATASET_KEY = ("file_id", "dataset_type")
SHEET_KEY = ("file_id", "sheet_name")
RAW, CLEAN = "raw_data", "clean_data"
HEADER_ROW = 1

# The optimizer infers not-null filters for some rules but not others. Making them explicit keeps
# the row side of every rule's join identical, so Spark reuses a single shuffle for all of them.
_IS_DATA_ROW = f"row_no > {HEADER_ROW} and file_id is not null and cells is not null"

# Each block spans 2^11 rows. Block ids wrap around to bound the size of a sheet's block list.
_BLOCK_BITS = 11
_MAX_BLOCKS = 2**15


@cached_expression
def _block_id() -> Column:
    return F.pmod(F.shiftright("row_no", _BLOCK_BITS), F.lit(_MAX_BLOCKS)).cast(
        "smallint"
    )


@cached_expression
def column_names(header: str) -> Column:
    """Return a header row's normalized names, with null for blank cells and repeated names."""

    def nullify_duplicates(names: Column) -> Column:
        return F.transform(
            names, lambda name, index: F.when(index_of(names, name) == index, name)
        )

    return let(F.transform(F.coalesce(header, F.array()), folded), nullify_duplicates)


def get_sheet_headers(rows: DataFrame) -> DataFrame:
    """Return one row per sheet with its block ids as `blocks` and `column_names` as `header`."""
    blocks = rows.select(*SHEET_KEY, _block_id().alias("block")).distinct()
    header_rows = rows.where(F.col("row_no") == HEADER_ROW).select(*SHEET_KEY, "cells")
    return (
        blocks.unionByName(header_rows, allowMissingColumns=True)
        .groupBy(*SHEET_KEY)
        .agg(
            F.collect_list("block").alias("blocks"),
            F.first("cells", True).alias("header"),
        )
        .withColumn("header", column_names("header"))
    )


def sheet_block_key() -> Column:
    """Return a row's sheet and `block`. Grouping by this key reuses `lookup_by_block`'s shuffle."""
    return F.struct(*SHEET_KEY, _block_id().alias("block"))


def lookup_by_block(rows: DataFrame, sheets: DataFrame, how: str) -> DataFrame:
    """Join spreadsheet rows to a table with one row per sheet, salting by block to avoid skew."""
    blocks = lookup_join(
        rows.select(*SHEET_KEY, _block_id().alias("block")).distinct(),
        sheets,
        SHEET_KEY,
        "inner",
    )
    hinted_blocks = blocks.hint("shuffle_hash")
    return lookup_join(
        rows, hinted_blocks, [*SHEET_KEY, "block"], how, computed={"block": _block_id()}
    )


@dataclass(frozen=True)
class Datasets:
    """The input data available to a validation rule.

    Attributes:
        files: One row per dataset.
        sheets: One row per sheet of a dataset, as returned by `get_sheet_headers`. `spec_id` and
            `sheet` identify the matching spec, if any. `key_index`, `parent_index` and
            `cell_indexes` locate the spec's key, parent and listed columns, and are negative for
            columns missing from the header.
        rows: Spreadsheet rows. May contain duplicates and rows from other files.
        specs: The `dataset_specs` table.
        warehouse: Provides any other table that a rule needs.
        postponed: The files deferred because memory ran out, if any.
        shares_scan: Whether `data_rows` always uses a shuffle hash join, with no sort. All uses in
            one query then reuse that shuffle, whereas a broadcast join would rescan the rows for
            each use.
        together: Whether several rules run in one query. If so, cell-level checks share a single
            pass over the cells.
    """

    files: DataFrame
    sheets: DataFrame
    rows: DataFrame
    specs: DataFrame
    warehouse: Warehouse
    postponed: DataFrame | None = None
    shares_scan: bool = False
    together: bool = False

    @classmethod
    def open(cls, warehouse: Warehouse) -> Datasets:
        """Load the warehouse's `dataset_files`, matching sheets to specs by `dataset_type`."""
        files = warehouse["dataset_files"]
        rows = warehouse["sheet_rows"]
        specs = warehouse["dataset_specs"]
        aliases = specs.select(
            "dataset_type",
            F.explode(F.array_distinct("aliases")).alias("alias"),
            "spec_id",
            "sheet",
            "key_column",
            "parent_column",
            F.col("column_specs.column_name").alias("listed"),
        )
        dataset_sheets = lookup_join(
            get_sheet_headers(rows), files.select(*DATASET_KEY), ["file_id"], "inner"
        )
        alias_key = {"alias": folded("sheet_name")}
        matched = lookup_join(
            dataset_sheets, aliases, ["dataset_type", "alias"], computed=alias_key
        )
        sheets = matched.withColumns(
            {
                "key_index": index_of("header", F.col("key_column")),
                "parent_index": index_of("header", F.col("parent_column")),
                "cell_indexes": F.transform(
                    "listed", lambda name: index_of("header", name)
                ),
            }
        )
        sheets = sheets.drop("key_column", "parent_column", "listed")
        return cls(files, sheets, rows, specs, warehouse)

    @property
    def cleaning_log(self) -> DataFrame:
        """The changes logged by the teams. May include entries for other files."""
        return self.warehouse["cleaning_log"]

    def materialized(self) -> Datasets:
        """Return a copy with `sheets` materialized, to avoid recomputing it on repeated use."""
        return replace(self, sheets=materialize(self.sheets))

    def where(self, condition: Column) -> Datasets:
        """Filter the datasets by a condition on `file_id` and `dataset_type`."""
        return replace(
            self, files=self.files.where(condition), sheets=self.sheets.where(condition)
        )

    def among(self, selected: DataFrame, inside: bool = True) -> Datasets:
        """Semi-join with `selected` on `file_id` and `dataset_type`; anti-join if not `inside`."""
        keys = selected.select(*DATASET_KEY)
        how = "left_semi" if inside else "left_anti"
        files, sheets = (
            lookup_join(df, keys, DATASET_KEY, how) for df in (self.files, self.sheets)
        )
        return replace(self, files=files, sheets=sheets)

    def matching(self, *spec_sheets: str) -> DataFrame:
        """Return the sheets that match one of the named specs, or any spec if none is named."""
        sheet = F.col("sheet")
        return self.sheets.where(
            sheet.isin(*spec_sheets) if spec_sheets else sheet.isNotNull()
        )

    def with_one_sheet_for(self, *spec_sheets: str) -> DataFrame:
        """Return the datasets in which exactly one sheet matches each named spec.

        Each matching row of `sheets` is returned as a struct column named after its spec.
        """
        sheet_struct = F.struct(*self.sheets.columns)

        def get_unique_match(spec_sheet: str) -> Column:
            is_match = F.col("sheet") == spec_sheet
            unique_match = F.when(
                F.count_if(is_match) == 1, F.max(F.when(is_match, sheet_struct))
            )
            return unique_match.alias(spec_sheet)

        grouped = self.matching(*spec_sheets).groupBy(*DATASET_KEY)
        return grouped.agg(*map(get_unique_match, spec_sheets)).dropna(
            subset=list(spec_sheets)
        )

    def sole_sheets(self, spec_sheet: str) -> DataFrame:
        """Return the sheets that are their dataset's only match for the named spec."""
        return self.with_one_sheet_for(spec_sheet).select(f"{spec_sheet}.*")

    def data_rows(self, sheets: DataFrame) -> DataFrame:
        """Return the rows below the header of `sheets`, joined with their sheet's columns."""
        rows = self.rows.where(_IS_DATA_ROW)
        blocks = sheets.withColumn("block", F.explode_outer("blocks")).drop("blocks")
        if self.shares_scan:
            blocks = blocks.hint("shuffle_hash")
        return lookup_join(
            rows,
            blocks,
            [*SHEET_KEY, "block"],
            "inner",
            computed={"block": _block_id()},
        )

    def keyed_rows(self, sheets: DataFrame) -> DataFrame:
        """Return the data rows of `sheets` that have a non-blank key, adding it as `record_id`."""
        rows = self.data_rows(sheets.where(F.col("key_index") >= 0))
        return rows.withColumn("record_id", value_at("key_index")).dropna(
            subset="record_id"
        )

    def records(self, sheets: DataFrame, **values: Column) -> DataFrame:
        """Deduplicate `sole_sheets` rows by `record_id`, keeping the first `row_no` and `values`."""
        first_values = [
            F.min_by(value, "row_no").alias(name) for name, value in values.items()
        ]
        grouped = self.keyed_rows(sheets).groupBy("record_id", *DATASET_KEY)
        return grouped.agg(F.min("row_no").alias("row_no"), *first_values)

    def column_specs(self) -> DataFrame:
        """Return one row per column listed in a spec, with its position as `spec_index`."""
        exploded = F.posexplode("column_specs").alias("spec_index", "column")
        id_columns = ["spec_id", "dataset_type", "sheet"]
        return self.specs.select(*id_columns, exploded).select(
            *id_columns, "spec_index", "column.*"
        )

    def with_listed_columns(self, matched: DataFrame) -> DataFrame:
        """Join sheets or their rows to their `column_specs`, adding each column's `cell_index`."""
        column_specs = self.column_specs().drop("dataset_type", "sheet")
        joined = lookup_join(matched, column_specs, ["spec_id"], "inner")
        return joined.withColumn(
            "cell_index", F.get("cell_indexes", F.col("spec_index"))
        )

    def specified_cells(self) -> DataFrame:
        """Return each data cell in a listed column with its spec, `cell_text` and stripped `value`.

        Filters on the column spec are pushed down, so cells in other columns are not processed.
        """
        return (
            self.with_listed_columns(self.data_rows(self.matching()))
            .where(F.col("cell_index") >= 0)
            .withColumn("cell_text", F.get("cells", F.col("cell_index")))
            .withColumn("value", evaluate_once(strip_to_null("cell_text")))
        )
