"""Batch dataset validation jobs. A rerun overwrites the results for the files it processes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.operators.cleaning import replay_log
from sheetwarden.operators.datasets import DATASET_KEY, HEADER_ROW, Datasets
from sheetwarden.operators.findings import bucket_counts, explode_findings
from sheetwarden.operators.responses import response_json
from sheetwarden.operators.rules import STANDARD_RULES, Rule
from sheetwarden.operators.skew import repartition_across_cores
from sheetwarden.operators.validation import Validation, validate
from sheetwarden.operators.workbooks import (
    to_sheet_rows,
    extract_rows,
    get_postponed_files,
)
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.plans.records import RecordTables
from sheetwarden.sources.keyed import TableFamily
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize, scratch_scope

_FILE_COLUMNS = ("file_id", "issue_key", "file_name", "landed_at")


def get_validation_tables(spark: SparkSession, output: str) -> TableFamily:
    """Return the output tables of the validation jobs, keyed by `file_id`.

    * `verdicts`: success flag, bucket counts and the violation count per rule.
    * `findings`: the findings shown in reports and comments.
    * `violations`: one row per violation, with its rule and location.
    * `responses` (workbooks only): the verdict and findings as one JSON document. Each finding's
      details hold its total violation count and its join key into `violations`.
    """
    return TableFamily(spark, output, head="verdicts", key=["file_id"])


def open_datasets(
    warehouse: Warehouse,
    requested: DataFrame,
    open_workbooks: bool = True,
    copy_rows: bool = True,
) -> Datasets:
    """Load only the files in `requested`, each under the `dataset_type` given there.

    Rows come from `sheet_rows` or, with `open_workbooks`, from the workbook if it was stored. Every
    table scan is pruned with `Warehouse.near` and semi-joined to the requested files before any
    other work. A workbook that runs out of memory is excluded from the datasets, so it gets no
    verdict, and is listed in `postponed`.

    Without `copy_rows`, the rows are not materialized and each use rescans `sheet_rows`, which is
    cheaper when they are used only a few times.
    """
    requested = requested.select(*DATASET_KEY).distinct()
    pruned = warehouse.near(requested)
    use_workbook = F.isnotnull("workbook") & F.lit(open_workbooks)
    file_metadata = pruned["dataset_files"].select(
        *_FILE_COLUMNS, use_workbook.alias("kept")
    )
    files = materialize(requested.join(file_metadata, "file_id"))

    def semi_join(selected_files: DataFrame, table: str) -> DataFrame:
        return pruned[table].join(selected_files, "file_id", "left_semi")

    extracted = extract_rows(
        repartition_across_cores(
            semi_join(files.where("kept"), "dataset_files"), "file_id"
        )
    )
    # Materialize as a single table: scanning through a union would copy every cell on each use.
    rows = semi_join(files.where("NOT kept"), "sheet_rows").unionByName(
        to_sheet_rows(extracted)
    )
    postponed = (
        None
        if get_postponed_files(extracted).isEmpty()
        else get_postponed_files(extracted)
    )
    if postponed is not None:
        files = files.join(postponed, "file_id", "left_anti")
    tables = warehouse.with_tables(
        dataset_files=files.drop("kept"),
        sheet_rows=materialize(rows) if copy_rows else rows,
        cleaning_log=semi_join(files, "cleaning_log"),
    )
    return replace(Datasets.open(tables), postponed=postponed)


def run_dataset_validation(
    warehouse: Warehouse,
    output: str,
    options: Options = DEFAULT_OPTIONS,
    rules: Sequence[Rule] = STANDARD_RULES,
    files: DataFrame | None = None,
    open_workbooks: bool = True,
    records: RecordTables | None = None,
) -> TableFamily:
    """Validate `files`, loaded with `open_datasets`, or by default all files without a workbook.

    For datasets stored in `records`, key and log checks use those tables, with identical results.
    """
    tables = get_validation_tables(warehouse.spark, output)
    with scratch_scope():
        if files is None:
            extracted_files = warehouse["dataset_files"].where("workbook IS NULL")
            file_metadata = extracted_files.select("dataset_type", *_FILE_COLUMNS)
            datasets = Datasets.open(warehouse.with_tables(dataset_files=file_metadata))
        else:
            datasets = open_datasets(warehouse, files, open_workbooks)
        validation = validate(
            datasets, records.serving(datasets, rules) if records else rules
        )
        runs = materialize(validation.runs(options))
        tables.replace(**_results(validation, runs))
    return tables


def run_workbook_validation(
    warehouse: Warehouse,
    output: str,
    options: Options = DEFAULT_OPTIONS,
    rules: Sequence[Rule] = STANDARD_RULES,
    records: RecordTables | None = None,
) -> TableFamily:
    """Validate every stored workbook from its bytes. Corrupt workbooks get an admin error."""
    files = warehouse["dataset_files"].dropna(subset="workbook")
    tables = get_validation_tables(warehouse.spark, output)
    with scratch_scope():
        datasets = open_datasets(warehouse, files)
        validation = validate(
            datasets, records.serving(datasets, rules) if records else rules
        )
        file_stats = datasets.rows.groupBy("file_id").agg(
            F.count_distinct("sheet_name").alias("sheets"),
            F.count_if(F.col("row_no") > HEADER_ROW).alias("data_rows"),
        )
        runs_with_stats = validation.runs(options).join(file_stats, "file_id", "left")
        runs = materialize(runs_with_stats.fillna(0, ["sheets", "data_rows"]))
        responses = runs.select(
            "file_id", response_json(_build_violations_reference).alias("response")
        )
        tables.replace(**_results(validation, runs), responses=responses)
    return tables


def _build_violations_reference(finding: Column) -> Column:
    """Build a finding's violation count and join key. Null key fields are omitted and match any value."""
    key_fields = {name: finding[name] for name in ("rule", "sheet_name", "column_name")}
    count = finding["detail_rows"]
    reference = struct_of(
        violations=count, violations_key=struct_of(file_id="file_id", **key_fields)
    )
    return F.when(count.isNotNull(), reference)


def _results(validation: Validation, runs: DataFrame) -> dict[str, DataFrame]:
    return {
        "verdicts": runs.withColumns(bucket_counts()).drop("findings"),
        "findings": explode_findings(runs, "file_id"),
        "violations": validation.violations,
    }


def run_log_replay(warehouse: Warehouse, output: str) -> DataFrame:
    """Rebuild all clean data from raw data and cleaning logs, then write and return `rebuilt_cells`."""
    tables = TableFamily(
        warehouse.spark, output, head="replayed_files", key=["file_id"]
    )
    with scratch_scope():
        datasets = Datasets.open(warehouse).materialized()
        files = datasets.files.select("file_id")
        tables.replace(replayed_files=files, rebuilt_cells=replay_log(datasets))
    return tables["rebuilt_cells"]
