"""Queries that load and validate datasets, from individual checks to the end-to-end worker."""

from __future__ import annotations

import functools
from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.functions.text import fill_null
from sheetwarden.operators import checks, cleaning
from sheetwarden.operators.copied_interviews import copied_interviews_rule
from sheetwarden.operators.datasets import Datasets
from sheetwarden.operators.publishing import get_receipts_as_of
from sheetwarden.operators.rule_packs import (
    LIMITS_SCHEMA,
    extended_rules,
    plausibility_rule,
)
from sheetwarden.operators.rules import ROSTER_SIZE_RULE
from sheetwarden.operators.validation import failed_rule_names, explode_rule_results
from sheetwarden.operators.validators import enough_rows, unreliable
from sheetwarden.options import Options
from sheetwarden.plans import validation, workbooks
from sheetwarden.plans.incremental import IncrementalValidation
from sheetwarden.plans.landing import load_into_store, build_store_inventory
from sheetwarden.plans.outside_validation import run_external_validation
from sheetwarden.plans.records import RecordTables
from sheetwarden.plans.retries import RetryJob
from sheetwarden.plans.tickets import split_by_id_range
from sheetwarden.plans.worker import Worker
from sheetwarden.queries.tickets import LOAD_SEQUENCE
from sheetwarden.sources.dataset_store import DatasetStore
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import create_scratch_folder

# Plausible (min, max) ranges for interview duration in minutes, household size and ages.
_DEFAULT_LIMITS = {
    "duration_min": (10, 240),
    "hh_size": (1, 30),
    "head_age": (15, 110),
    "age": (0, 110),
}


def _build_default_limits(spark: SparkSession) -> DataFrame:
    rows = [
        {"column_name": name, "low": Decimal(low), "high": Decimal(high)}
        for name, (low, high) in _DEFAULT_LIMITS.items()
    ]
    return F.broadcast(spark.createDataFrame(pa.Table.from_pylist(rows), LIMITS_SCHEMA))


def _load_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    return Datasets.open(Warehouse(spark, data_dir)).materialized()


def dataset_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stored workbooks as files, then load and hash those within the size limit."""
    files = Warehouse(spark, data_dir)["dataset_files"]
    manifest = workbooks.land_workbooks(files, create_scratch_folder(spark, "landing"))
    return workbooks.load_landed_workbooks(manifest).select(
        "file_id",
        "url",
        "status",
        F.length("workbook").cast("bigint").alias("loaded_bytes"),
        F.sha2("workbook", 256).alias("sha256"),
    )


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of each stored workbook, plus one row per unreadable workbook."""
    files = Warehouse(spark, data_dir)["dataset_files"]
    return workbooks.run_workbook_ingest(
        files, create_scratch_folder(spark, "cells")
    ).drop("reason")


def check_missing_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required sheets missing from each dataset."""
    missing_sheets = checks.missing_sheets(Datasets.open(Warehouse(spark, data_dir)))
    return missing_sheets.select("file_id", "sheet", "dataset_type")


def check_duplicate_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected sheets that match more than one sheet in a dataset."""
    return checks.duplicate_sheets(Datasets.open(Warehouse(spark, data_dir))).drop(
        "dataset_type"
    )


def check_mandatory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing mandatory columns and blank mandatory cells."""
    violations = checks.mandatory_gaps(_load_datasets(spark, data_dir))
    return violations.select(
        "file_id", "sheet_name", "column_name", "row_no", "problem"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose key is duplicated within their sheet."""
    return checks.repeated_keys(_load_datasets(spark, data_dir)).select(
        "file_id", "sheet_name", "row_no", "key_value", "occurrences", "first_row_no"
    )


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells that violate their column's declared type or allowed values."""
    return checks.schema_violations(_load_datasets(spark, data_dir)).drop(
        "dataset_type", "expected"
    )


def check_cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlogged changes between raw and clean data, and logged changes never applied."""
    datasets = _load_datasets(spark, data_dir)
    return cleaning.log_discrepancies(datasets).select(
        "file_id",
        "record_id",
        "column_name",
        "problem",
        "raw_value",
        "clean_value",
        "logged_value",
    )


def check_removed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose addition, removal or retention contradicts the cleaning log."""
    discrepancies = cleaning.removal_discrepancies(_load_datasets(spark, data_dir))
    return discrepancies.select("file_id", "record_id", "problem")


def check_sheet_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan rows, whose parent record is missing from the clean data."""
    return checks.orphan_rows(_load_datasets(spark, data_dir)).drop("dataset_type")


def check_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all files for numbers outside the default limits and dates later than the file date."""
    warehouse = Warehouse(spark, data_dir)
    tables = validation.run_dataset_validation(
        warehouse,
        create_scratch_folder(spark, "validation"),
        rules=[plausibility_rule(_build_default_limits(spark))],
        files=warehouse["dataset_files"],
    )
    location_cols = ("file_id", "sheet_name", "row_no", "column_name")
    return tables["violations"].select(
        *location_cols, "problem", F.col("value").alias("cell_text")
    )


def check_copied_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate records within a clean sheet that differ in at most two answers."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = create_scratch_folder(spark, "validation")
    rule = copied_interviews_rule(max_differing=2, min_shared=5)
    files = warehouse["dataset_files"]
    tables = validation.run_dataset_validation(
        warehouse, output_dir, rules=[rule], files=files
    )
    rule_cols = (F.col(field).alias(name) for field, name in rule.fields.items())
    return tables["violations"].select(
        "file_id", "sheet_name", "record_id", "row_no", *rule_cols
    )


def stored_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and cleaning log discrepancies in stored records without a shuffle."""
    records = RecordTables(spark, create_scratch_folder(spark, "records"))
    records.add(Datasets.open(Warehouse(spark, data_dir)))
    duplicates = records.repeated_keys().withColumnRenamed("key_value", "record_id")
    duplicates = duplicates.withColumn("problem", F.lit("repeated_key"))
    return (
        records.log_discrepancies().unionByName(duplicates, True).drop("dataset_type")
    )


def dataset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's sheet inventory after loading rows ahead of their headers and files."""
    warehouse = Warehouse(spark, data_dir)
    store = DatasetStore(spark, create_scratch_folder(spark, "store"))
    file_batches = split_by_id_range(warehouse["dataset_files"], "file_id", 3)
    row_batches = split_by_id_range(warehouse["sheet_rows"], "row_no", 3)[::-1]
    log_batches = split_by_id_range(warehouse["cleaning_log"], "entry_id", 3)
    for batch_id in LOAD_SEQUENCE:
        load_into_store(
            store, file_batches[batch_id], row_batches[batch_id], log_batches[batch_id]
        )
    return build_store_inventory(
        Datasets.open(replace(warehouse, store=store)).materialized()
    )


def validate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incrementally; return each file's verdict and the identical file it came from."""
    warehouse = Warehouse(spark, data_dir)
    batches = split_by_id_range(warehouse["dataset_files"], "file_id", 3)
    job = IncrementalValidation(warehouse, create_scratch_folder(spark, "incremental"))
    for batch_id in LOAD_SEQUENCE:
        job.load(batches[batch_id], batch_id)
    return job.files.current().select(
        "file_id",
        "issue_key",
        "judged_file_id",
        "reused",
        "violations",
        "failed_rules",
        "success",
    )


def cleaning_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean data at cell level by applying the cleaning log to each raw sheet."""
    return validation.run_log_replay(
        Warehouse(spark, data_dir), create_scratch_folder(spark, "rebuilt")
    )


def validate_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard rules on all extracted datasets and count violations per file and rule."""
    output_dir = create_scratch_folder(spark, "validation")
    tables = validation.run_dataset_validation(Warehouse(spark, data_dir), output_dir)
    return explode_rule_results(tables["verdicts"]).drop("dataset_type")


def validate_extended_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard, cross-sheet and plausibility rules on all files and return the findings."""
    warehouse = Warehouse(spark, data_dir)
    tables = validation.run_dataset_validation(
        warehouse,
        create_scratch_folder(spark, "validation"),
        rules=extended_rules(_build_default_limits(spark)),
        files=warehouse["dataset_files"],
    )
    violation_count = F.coalesce("detail_rows", F.lit(0))
    return (
        tables["findings"].withColumn("violations", violation_count).drop("detail_rows")
    )


def validate_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job with a custom rule: household size must match the roster."""
    warehouse = Warehouse(spark, data_dir)
    tables = validation.run_dataset_validation(
        warehouse,
        create_scratch_folder(spark, "validation"),
        rules=[ROSTER_SIZE_RULE],
        files=warehouse["dataset_files"].where(ROSTER_SIZE_RULE.applies()),
        open_workbooks=False,
    )
    return tables["violations"].select(
        "file_id",
        "record_id",
        "rule",
        "row_no",
        F.col("value").cast("bigint").alias("stated_size"),
        F.col("expected").cast("bigint").alias("roster_rows"),
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored workbook from its raw bytes and return one verdict per file."""
    output_dir = create_scratch_folder(spark, "validation")
    tables = validation.run_workbook_validation(Warehouse(spark, data_dir), output_dir)
    failed_rules = failed_rule_names().alias("failed_rules")
    return tables["verdicts"].select(
        "file_id", "sheets", "data_rows", "violations", failed_rules, "success"
    )


def submission_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the worker end to end over the queue and return each delivery's outcome."""
    warehouse = Warehouse(spark, data_dir)
    worker = Worker(warehouse, create_scratch_folder(spark, "worker"))
    return worker.run(warehouse["queue_deliveries"]).drop("force_revalidation")


def worker_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worker's report cells, using a fixed clock and an unknown validator version."""
    warehouse = Warehouse(spark, data_dir)
    options = Options(clock="2026-07-01T00:00:00Z", validator_version="unknown")
    worker = Worker(warehouse, create_scratch_folder(spark, "worker"), options)
    return worker.report_tables(warehouse["queue_deliveries"])["cells"]


def worker_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every violation the worker stores, with its rule and location and no row limit."""
    warehouse = Warehouse(spark, data_dir)
    worker = Worker(warehouse, create_scratch_folder(spark, "worker"))
    worker.run(warehouse["queue_deliveries"])
    rule = F.col("rule")
    duplicate_key = F.when(rule == "UniqueColumn", F.col("record_id"))
    return worker.read("violations").select(
        "file_id",
        "dataset_type",
        "rule",
        fill_null("sheet_name").alias("sheet_name"),
        F.coalesce("row_no", F.lit(0)).alias("row_no"),
        fill_null(F.when(rule == "CleaningLog", F.col("record_id"))).alias("record_id"),
        fill_null("column_name").alias("column_name"),
        F.when(rule.isin("Mandatory", "Schema", "CleaningLog"), F.col("problem")).alias(
            "problem"
        ),
        F.coalesce(duplicate_key, "value").alias("found_value"),
        "raw_value",
        F.when(rule == "CleaningLog", F.col("expected")).alias("logged_value"),
    )


def worker_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's publishing route, based on the last known receipt, and its duration."""
    warehouse = Warehouse(spark, data_dir)
    deliveries = warehouse["queue_deliveries"]
    receipts = get_receipts_as_of(deliveries, warehouse["validator_responses"])
    worker = Worker(
        warehouse, create_scratch_folder(spark, "worker"), receipts=receipts
    )
    worker.run(deliveries)
    uploads = worker.read("uploads").join(receipts, "delivery_id", "left")
    output_cols = (
        "delivery_id",
        "issue_key",
        "receipt_run_id",
        "route",
        "desk_id",
        "portal_refused",
    )
    return uploads.select(*output_cols).join(worker.durations(), "delivery_id")


def validate_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an external validator on submitted workbooks; return outcome and timing per delivery."""
    output_dir = create_scratch_folder(spark, "outside")
    return run_external_validation(Warehouse(spark, data_dir), enough_rows, output_dir)


def worker_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's attempts against a validator that can hang or crash.

    The validator's simulated memory limit increases with each attempt.
    """
    warehouse = Warehouse(spark, data_dir)
    validators = [
        functools.partial(unreliable, max_cells=500 * attempt) for attempt in (1, 2, 3)
    ]
    job = RetryJob(
        warehouse,
        validators,
        create_scratch_folder(spark, "retries"),
        Options(call_seconds=5),
    )
    return job.run(warehouse["queue_deliveries"]).select(
        "message_id",
        "attempt_no",
        "issue_key",
        "file_id",
        "outcome",
        "error_findings",
        "status",
    )
