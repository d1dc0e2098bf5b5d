"""Bucketed record tables that allow repeated validation without a shuffle.

Dataset keys, raw records, clean records and logged changes are stored in tables that are all
bucketed and sorted by file and record. All rows for a record are therefore co-located in the same
bucket of each table, while the records of a large file are still distributed across all buckets.

Validation runs its key and cleaning log checks against these tables for every dataset that is
unchanged since it was stored. Stored data remains valid when the rules change, or when a spec's
columns, types or allowed values do.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.functions.cells import index_of
from sheetwarden.functions.text import strip_to_null
from sheetwarden.operators import checks, cleaning
from sheetwarden.operators.datasets import CLEAN, DATASET_KEY, RAW, Datasets
from sheetwarden.operators.rules import Rule
from sheetwarden.operators.skew import lookup_join
from sheetwarden.sources.folders import Folder
from sheetwarden.sources.pruning import build_id_pushdown_filter
from sheetwarden.sources.sinks import (
    append,
    append_new,
    run_concurrently,
    read_table_like,
)
from sheetwarden.sources.workspace import materialize, scratch_scope

_RECORD_KEY = ["file_id", "record_id"]
_TABLE_SCHEMAS = {
    "keys": "sheet_name string, word bigint, row_bits bigint, first_row_no bigint",
    RAW: "answers map<string, string>",
    CLEAN: "answers map<string, string>",
    "changes": "column_name string, logged_value string, has_column boolean",
}
# Additional key columns for the tables that can have multiple rows per record.
_SORT_COLUMNS = {"keys": ["sheet_name", "word"], "changes": ["column_name"]}
_LAYOUT_FILE = "_layout.json"
_BEGUN, _COMPLETE = "begun", "complete"
_VERSION_KEY = ["file_id", "version"]


class RecordTables:
    """Bucketed tables under `root`, registered as external tables in the session catalog.

    * `keys`: the rows containing each ID in any matching sheet, as a bitmap of row numbers in
      64-bit words. This limits bucket skew when a single ID fills a whole sheet.
    * `raw_data` and `clean_data`: the records of paired datasets, limited to their shared columns.
    * `changes`: the latest logged change for each cell of those datasets.

    Two unbucketed marker tables track each file's `version`: `begun` is written before its first
    row and `complete` after its last, so versions never mix and partial writes are never used.

    The number of `buckets` is fixed on first use and defaults to one per core.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._root = root
        folder = Folder(spark, root)
        if not folder.read_text(_LAYOUT_FILE):
            layout = {"buckets": buckets or spark.sparkContext.defaultParallelism}
            folder.write_text(_LAYOUT_FILE, json.dumps(layout))
        self._buckets = json.loads(folder.read_text(_LAYOUT_FILE))["buckets"]
        self._prefix = f"records_{hashlib.sha256(folder.uri.encode()).hexdigest()[:16]}"
        for name in (*_TABLE_SCHEMAS, _BEGUN, _COMPLETE):
            Folder(spark, f"{root}/{name}").create()
        for name, columns in _TABLE_SCHEMAS.items():
            ddl = f"""
                CREATE TABLE IF NOT EXISTS {self._prefix}_{name}
                (file_id bigint, record_id string, dataset_type string, {columns}) USING parquet
                CLUSTERED BY (file_id, record_id) SORTED BY (file_id, record_id)
                INTO {self._buckets:d} BUCKETS LOCATION :location"""
            spark.sql(ddl, args={"location": f"{folder.uri}/{name}"})

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.table(f"{self._prefix}_{name}")

    def add(self, datasets: Datasets) -> None:
        """Store complete datasets, keeping only the first version and type seen for each file."""
        with scratch_scope():
            datasets = datasets.materialized()
            versions = materialize(_compute_versions(datasets))
            first_versions = versions.groupBy("file_id").agg(
                F.min("version").alias("version")
            )
            append_new(first_versions, f"{self._root}/{_BEGUN}", ["file_id"])
            pending = materialize(
                self._noted(self._noted(versions, _BEGUN), _COMPLETE, "left_anti")
            )
            if pending.isEmpty():
                return
            datasets = datasets.among(pending).materialized()
            paired = datasets.with_one_sheet_for(RAW, CLEAN)
            shared_columns = F.array_intersect(
                F.array_compact(f"{RAW}.header"), f"{CLEAN}.header"
            )
            sheet_pairs = materialize(paired.withColumn("shared", shared_columns))
            latest_changes = cleaning.get_latest_changes(datasets.cleaning_log)
            changes = lookup_join(latest_changes, sheet_pairs, ["file_id"], "inner")
            has_column = F.array_contains("shared", F.col("column_name"))
            tables = {
                "keys": _build_key_bitmaps(datasets),
                RAW: _build_records(datasets, sheet_pairs, RAW),
                CLEAN: _build_records(datasets, sheet_pairs, CLEAN),
                "changes": changes.withColumn("has_column", has_column),
            }
            writes = (
                functools.partial(self._append, *table) for table in tables.items()
            )
            run_concurrently(self._spark, *writes)
            append(pending.select(*_VERSION_KEY), f"{self._root}/{_COMPLETE}")

    def holding(self, datasets: Datasets) -> DataFrame:
        """Return the keys of the datasets whose current version is fully stored."""
        stored_keys = materialize(
            self._noted(_compute_versions(datasets), _COMPLETE).select(*DATASET_KEY)
        )
        # Another job may have written some of them since this session cached the file listings.
        for name in _TABLE_SCHEMAS:
            self._spark.catalog.refreshTable(f"{self._prefix}_{name}")
        return stored_keys

    def serving(self, datasets: Datasets, rules: Sequence[Rule]) -> list[Rule]:
        """Return equivalent rules that check stored datasets against the bucketed tables.

        Datasets that are new, or have gained a row or log entry, fall back to the original check.
        """
        stored_checks = {
            checks.repeated_keys: self.repeated_keys,
            cleaning.log_discrepancies: self.log_discrepancies,
        }
        stored_keys = self.holding(datasets)
        id_filter = build_id_pushdown_filter(stored_keys, "file_id")
        all_stored = datasets.among(stored_keys, False).files.isEmpty()

        def wrap_rule(rule: Rule) -> Rule:
            def check(subset: Datasets) -> DataFrame:
                requested_keys = subset.among(stored_keys).files.select(*DATASET_KEY)
                stored_findings = stored_checks[rule.check]().where(id_filter)
                findings = lookup_join(
                    stored_findings, requested_keys, DATASET_KEY, "left_semi"
                )
                if all_stored:
                    return findings
                return findings.unionByName(
                    rule.check(subset.among(stored_keys, inside=False))
                )

            return replace(rule, check=check)

        return [
            wrap_rule(rule) if rule.check in stored_checks else rule for rule in rules
        ]

    def repeated_keys(self) -> DataFrame:
        """Find duplicate keys in all stored datasets, equivalent to `checks.repeated_keys`."""
        sheet_entry = F.struct("sheet_name", F.struct("occurrences", "first_row_no"))
        # Aggregate to one row per record, since an additional join key would reintroduce a shuffle.
        duplicates = (
            self["keys"]
            .groupBy(*_RECORD_KEY, "sheet_name")
            .agg(
                F.sum(F.bit_count("row_bits")).alias("occurrences"),
                F.min("first_row_no").alias("first_row_no"),
            )
            .where("occurrences > 1")
            .groupBy(*_RECORD_KEY)
            .agg(F.map_from_entries(F.collect_list(sheet_entry)).alias("by_sheet"))
        )
        set_bits = F.filter(
            F.sequence(F.lit(0), F.lit(63)), lambda bit: F.bit_get("row_bits", bit) == 1
        )
        return (
            self["keys"]
            .join(duplicates.hint("merge"), _RECORD_KEY)
            .withColumn("repeat", F.try_element_at("by_sheet", "sheet_name"))
            .dropna(subset="repeat")
            .withColumn("bit", F.explode(set_bits))
            .withColumn("row_no", F.shiftleft("word", 6) + F.col("bit"))
            .selectExpr(
                *DATASET_KEY,
                "sheet_name",
                "row_no",
                "record_id AS key_value",
                "repeat.*",
            )
        )

    def log_discrepancies(self) -> DataFrame:
        """Return the equivalent of `cleaning.log_discrepancies` for all stored datasets."""
        raw = self[RAW].withColumnRenamed("answers", "raw")
        clean = self[CLEAN].select(*_RECORD_KEY, F.col("answers").alias("clean"))
        records = raw.join(clean.hint("merge"), _RECORD_KEY)
        logged_columns = F.collect_list("column_name").alias("logged")
        logged_by_record = self["changes"].groupBy(*_RECORD_KEY).agg(logged_columns)

        def is_changed(column: Column) -> Column:
            return ~F.try_element_at("raw", column).eqNullSafe(
                F.try_element_at("clean", column)
            )

        changed_columns = F.filter(F.map_keys("raw"), is_changed)
        unlogged_column = F.explode_outer(
            F.array_except(changed_columns, F.coalesce("logged", F.array()))
        )
        unlogged = (
            records.join(logged_by_record.hint("merge"), _RECORD_KEY, "left")
            .withColumn("column_name", unlogged_column)
            .withColumn("problem", F.when(F.isnotnull("column_name"), "unlogged"))
        )
        values = {
            f"{side}_value": F.try_element_at(side, "column_name")
            for side in ("raw", "clean")
        }
        has_target = F.col("has_column") & F.isnotnull("clean")
        is_applied = values["clean_value"].eqNullSafe(F.col("logged_value"))
        problem = F.when(~has_target, "no_target").when(~is_applied, "not_applied")
        unapplied = (
            self["changes"]
            .join(records.drop("dataset_type").hint("merge"), _RECORD_KEY, "left")
            .withColumn("problem", problem)
        )
        discrepancies = unlogged.unionByName(
            unapplied, allowMissingColumns=True
        ).dropna(subset="problem")
        cell_key = (*DATASET_KEY, "record_id", "column_name")
        return discrepancies.withColumns(values).select(
            *cell_key, "problem", *values, "logged_value"
        )

    def _noted(
        self, versions: DataFrame, stage: str, how: str = "left_semi"
    ) -> DataFrame:
        markers = read_table_like(
            versions.select(*_VERSION_KEY), f"{self._root}/{stage}"
        )
        return versions.join(markers, _VERSION_KEY, how)

    def _append(self, name: str, df: DataFrame) -> None:
        self._spark.catalog.refreshTable(f"{self._prefix}_{name}")
        existing = self[name]
        key = [*_RECORD_KEY, *_SORT_COLUMNS.get(name, ())]
        new_rows = df.join(existing, key, "left_anti").select(*existing.columns)
        # Repartition to match the bucketing so that each task writes a single file.
        new_rows.repartition(self._buckets, *_RECORD_KEY).write.insertInto(
            f"{self._prefix}_{name}"
        )


def _compute_versions(datasets: Datasets) -> DataFrame:
    """Hash all inputs to each dataset's records. Summing row hashes avoids shuffling the rows."""

    def sum_hashes(*columns: str) -> Column:
        return F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(38,0)"))

    log_checksum = sum_hashes(
        "entry_id", "record_id", "column_name", "change_type", "new_value"
    )
    components = (
        (
            datasets.rows,
            ["file_id"],
            sum_hashes("sheet_name", "row_no", "cells").alias("rows"),
        ),
        (datasets.cleaning_log, ["file_id"], log_checksum.alias("log")),
        (
            datasets.sheets,
            DATASET_KEY,
            sum_hashes("sheet_name", "sheet", "key_index").alias("roles"),
        ),
    )
    checksums = datasets.files.select(*DATASET_KEY)
    for df, key, checksum in components:
        checksums = lookup_join(checksums, df.groupBy(*key).agg(checksum), key)
    return checksums.select(
        *DATASET_KEY, F.md5(F.to_json(F.struct("*"))).alias("version")
    )


def _build_key_bitmaps(datasets: Datasets) -> DataFrame:
    rows = datasets.keyed_rows(datasets.matching()).withColumn(
        "word", F.shiftright("row_no", 6)
    )
    return rows.groupBy("record_id", *DATASET_KEY, "sheet_name", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, int(row_no & 63))")).alias("row_bits"),
        F.min("row_no").alias("first_row_no"),
    )


def _build_records(datasets: Datasets, sheet_pairs: DataFrame, side: str) -> DataFrame:
    indexes = F.transform("shared", lambda name: index_of(f"{side}.header", name))
    sheets = sheet_pairs.select(f"{side}.*", "shared", indexes.alias("indexes"))
    values = F.transform("indexes", lambda index: strip_to_null(F.get("cells", index)))
    return datasets.records(sheets, answers=F.map_from_arrays("shared", values))
