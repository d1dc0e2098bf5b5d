"""Promote each ticket's latest valid dataset to typed tables."""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from dataclasses import replace
from itertools import starmap

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sheetwarden.functions.columns import quoted, struct_of
from sheetwarden.functions.text import strip_to_null
from sheetwarden.operators.datasets import CLEAN, DATASET_KEY, Datasets
from sheetwarden.operators.rules import STANDARD_RULES, Rule
from sheetwarden.operators.skew import lookup_join, get_latest_per_key
from sheetwarden.operators.validation import failed_rule_names, validate
from sheetwarden.plans.validation import open_datasets
from sheetwarden.sources.keyed import BUCKET_COLUMN, KeyedTable, TableFamily
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize, scratch_scope

_SPARK_TYPES = {"integer": "bigint", "decimal": "double", "date": "date"}
_VERSION_COLUMNS = ("issue_key", *DATASET_KEY, "landed_at")
_LINEAGE_COLUMNS = ("issue_key", "file_id", "row_no")
_CELL_SCHEMA = """issue_key string, file_id bigint, dataset_type string, sheet string, column_name string,
    text string, number double, date date"""
# Specs are collected to the driver, and each table adds a Spark job to every load.
_MAX_TABLES = 10_000
# Distinct values are collected in memory for files with at most this many stored rows.
_SMALL_FILE_MAX_ROWS = 4096


class Promotion:
    """Promotion job that maintains the following tables under `output`.

    * `tables["promoted"]`: each ticket's current file, the latest to land that passed validation.
    * `tables[name]` for each name in `sheets`: the rows of those files for one clean or child sheet
      of one dataset type, cast to the spec's schema. A new version fully replaces the previous one,
      and only current versions are kept on disk. Spec columns that collide with `issue_key`,
      `file_id`, `row_no` or `key_bucket` get a trailing underscore.
    * `held_back`: the files that failed validation, with their `failed_rules`.
    """

    def __init__(
        self, warehouse: Warehouse, output: str, rules: Sequence[Rule] = STANDARD_RULES
    ) -> None:
        self._warehouse, self._rules = warehouse, rules
        self.tables = TableFamily(
            warehouse.spark, output, head="promoted", key=["issue_key"]
        )
        self.held_back = KeyedTable(warehouse.spark, output, "held_back", ["file_id"])
        is_promotable = (F.col("sheet") == CLEAN) | F.isnotnull("parent_column")
        specs = (
            warehouse.scan("dataset_specs").where(is_promotable).take(_MAX_TABLES + 1)
        )
        if len(specs) > _MAX_TABLES:
            raise ValueError(
                f"more than {_MAX_TABLES} sheets are specified for hand-over"
            )
        self.sheets = {_table_name(spec): spec for spec in specs}

    def load(self, files: DataFrame) -> None:
        """Validate `files` and promote those that pass. Idempotent and order-independent."""
        with scratch_scope():
            datasets = open_datasets(self._warehouse, files).materialized()
            runs = validate(datasets, self._rules).runs()
            failed_rules = failed_rule_names().alias("failed_rules")
            results = materialize(
                runs.select(*_VERSION_COLUMNS, "success", failed_rules)
            )
            self.held_back.upsert(results.where("NOT success"))

            valid_files = results.where("success").select(*_VERSION_COLUMNS)
            current = self.tables.rows_for(valid_files, like=valid_files)
            latest = get_latest_per_key(
                valid_files.unionByName(current),
                ["issue_key"],
                ["landed_at", "file_id"],
            )
            to_promote = materialize(
                latest.join(current, "file_id", "left_anti").select(*_VERSION_COLUMNS)
            )
            rows = materialize(self._listed_values(datasets, to_promote))
            typed_tables = {
                name: _to_typed_rows(rows, spec) for name, spec in self.sheets.items()
            }
            self.tables.replace(promoted=to_promote, **typed_tables)

    def profile(self) -> DataFrame:
        """Return row, non-null and distinct counts and value range per ticket, sheet and column."""
        specs_with_columns = {
            name: spec for name, spec in self.sheets.items() if spec["column_specs"]
        }
        tables = [
            (self.tables[name], spec) for name, spec in specs_with_columns.items()
        ]
        empty_df = self._warehouse.spark.createDataFrame([], _CELL_SCHEMA).limit(0)
        file_ids = _union_all(
            empty_df.select("file_id"), *(rows.select("file_id") for rows, _ in tables)
        )
        large_files = materialize(
            file_ids.groupBy("file_id")
            .count()
            .where(F.col("count") > _SMALL_FILE_MAX_ROWS)
        )

        def join_large_files(how: str) -> list[tuple[DataFrame, Row]]:
            return [
                (lookup_join(rows, large_files, ["file_id"], how), spec)
                for rows, spec in tables
            ]

        cells = _union_all(
            empty_df, *starmap(_unpivot_cells, join_large_files("left_semi"))
        )
        return _union_all(
            _profile_cells(cells),
            *starmap(_profile_rows, join_large_files("left_anti")),
        )

    def _listed_values(self, datasets: Datasets, to_promote: DataFrame) -> DataFrame:
        """Extract the spec's column values from each row of the files being promoted.

        Other files are filtered out before any shuffle. Sorting by `spec_id` enables data skipping
        when each table reads its own rows.
        """
        is_promotable = F.col("spec_id").isin(
            [spec["spec_id"] for spec in self.sheets.values()]
        )
        sheets = datasets.sheets.where(is_promotable).join(
            to_promote.select("file_id", "issue_key"), "file_id"
        )
        sheet_key = ("spec_id", "issue_key", "file_id", "sheet_name")
        sheets = materialize(sheets.select(*sheet_key, "blocks", "cell_indexes"))
        filtered = replace(
            datasets,
            rows=lookup_join(datasets.rows, to_promote, ["file_id"], "left_semi"),
        )
        values = F.transform(
            "cell_indexes", lambda index: strip_to_null(F.get("cells", index))
        )
        value_rows = filtered.data_rows(sheets).select(
            *sheet_key, "row_no", values.alias("values")
        )
        return value_rows.distinct().sortWithinPartitions("spec_id")


def _union_all(*dfs: DataFrame) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def _table_name(spec: Row) -> str:
    return re.sub(
        r"\W+", "_", f"{spec['dataset_type']} {spec['sheet']} {spec['spec_id']}"
    )


def _stored_column_name(column_spec: Row, spec: Row) -> str:
    name = column_spec["column_name"]
    reserved = {*_LINEAGE_COLUMNS, BUCKET_COLUMN} | {
        other["column_name"] for other in spec["column_specs"]
    } - {name}
    while name in reserved:
        name += "_"
    return name


def _to_typed_rows(rows: DataFrame, spec: Row) -> DataFrame:
    def cast_column(index: int, column_spec: Row) -> Column:
        value = F.get("values", index).try_cast(
            _SPARK_TYPES.get(column_spec["data_type"], "string")
        )
        if column_spec["data_type"] == "decimal":
            # Adding zero normalizes -0.0 to 0.0.
            value = F.when(F.abs(value) < float("inf"), value + 0.0)
        return value.alias(_stored_column_name(column_spec, spec))

    columns = (
        cast_column(index, column_spec)
        for index, column_spec in enumerate(spec["column_specs"])
    )
    spec_rows = rows.where(F.col("spec_id") == spec["spec_id"])
    return spec_rows.select(*_LINEAGE_COLUMNS, *columns)


def _unpivot_cells(rows: DataFrame, spec: Row) -> DataFrame:
    def build_cell(column_spec: Row) -> Column:
        value, number, date = _stored_value(column_spec, spec)
        name = F.lit(column_spec["column_name"])
        return struct_of(
            column_name=name, text=value.cast("string"), number=number, date=date
        )

    cells = F.inline(F.array(*map(build_cell, spec["column_specs"])))
    return rows.select("issue_key", "file_id", *_spec_literal_columns(spec), cells)


def _profile_cells(cells: DataFrame) -> DataFrame:
    """Profile unpivoted cells. Shuffles every value to distribute large files across all tasks."""
    return cells.groupBy("issue_key", "sheet", "column_name", *DATASET_KEY).agg(
        F.count("*").alias("data_rows"),
        F.count("text").alias("filled_cells"),
        F.count_distinct("text").alias("distinct_values"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.max("date").alias("last_date"),
    )


def _profile_rows(rows: DataFrame, spec: Row) -> DataFrame:
    """Profile files of at most `_SMALL_FILE_MAX_ROWS` rows, grouping by file instead of value."""

    def build_column_stats(column_spec: Row) -> Column:
        value, number, date = _stored_value(column_spec, spec)
        return struct_of(
            column_name=F.lit(column_spec["column_name"]),
            data_rows=F.count("*"),
            filled_cells=F.count(value),
            distinct_values=F.size(F.collect_set(value)).cast("bigint"),
            min_number=F.min(number),
            max_number=F.max(number),
            last_date=F.max(date),
        )

    column_stats = F.array(*map(build_column_stats, spec["column_specs"])).alias(
        "columns"
    )
    stats_by_file = rows.groupBy("file_id", "issue_key").agg(column_stats)
    return stats_by_file.select(
        "issue_key", "file_id", *_spec_literal_columns(spec), F.inline("columns")
    )


def _stored_value(column_spec: Row, spec: Row) -> tuple[Column, Column, Column]:
    """Return a stored column as is, as a double and as a date (null if it is not of that type)."""
    value = quoted(_stored_column_name(column_spec, spec))
    data_type = column_spec["data_type"]
    number = (value if data_type in ("integer", "decimal") else F.lit(None)).cast(
        "double"
    )
    return value, number, (value if data_type == "date" else F.lit(None)).cast("date")


def _spec_literal_columns(spec: Row) -> list[Column]:
    return [F.lit(spec[name]).alias(name) for name in ("dataset_type", "sheet")]
