"""Jobs that ingest, report on and publish responses from an external validator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.functions.json_faults import classify_json_error
from sheetwarden.operators import publishing, reports
from sheetwarden.operators.comments import build_run_comments
from sheetwarden.operators.findings import explode_findings
from sheetwarden.operators.responses import (
    TEXT_FIELDS,
    parse_runs,
    parse_runs_for_reports,
)
from sheetwarden.operators.skew import repartition_across_cores
from sheetwarden.operators.submissions import route_deliveries
from sheetwarden.operators.triage import get_tickets_with_context, triage_deliveries
from sheetwarden.operators.workbooks import extract_rows, measure_reports
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.sources.files import load_file, build_workbook_path
from sheetwarden.sources.keyed import KeyedTable, TableFamily
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workbooks import save_workbook
from sheetwarden.sources.workspace import materialize, scratch_scope


def get_response_tables(spark: SparkSession, output: str) -> TableFamily:
    """Return the `runs`, `findings` and `quarantine` tables.

    `quarantine` holds the raw text and `reason` for each malformed response.
    """
    return TableFamily(spark, output, head="runs", key=["run_id"])


def run_response_ingest(responses: DataFrame, output: str) -> TableFamily:
    """Upsert responses into the response tables, replacing existing runs with the same ID."""
    tables = get_response_tables(responses.sparkSession, output)
    with scratch_scope():
        parsed = parse_runs(responses, (*TEXT_FIELDS, "details"), graded=True)
        text_if_malformed = F.when(F.col("broken"), F.col("response"))
        runs = materialize(parsed.withColumn("response", text_if_malformed))
        malformed = runs.where("broken").select("run_id", "issue_key", "response")
        tables.replace(
            runs=runs.drop("response", "broken", "findings"),
            findings=explode_findings(runs),
            quarantine=malformed.withColumn("reason", classify_json_error("response")),
        )
    return tables


def get_report_tables(
    spark: SparkSession, output: str, key: Sequence[str] = ("run_id",)
) -> TableFamily:
    """Return the `reports`, `sheets` (including column names) and `cells` tables."""
    return TableFamily(spark, output, head="reports", key=list(key))


def store_reports(
    reports_df: DataFrame, output: str, key: Sequence[str] = ("run_id",)
) -> TableFamily:
    """Upsert reports into the report tables, fully replacing any report with the same `key`."""
    tables = get_report_tables(reports_df.sparkSession, output, key)
    with scratch_scope():
        reports_df = materialize(reports_df)
        sheets = reports.explode_report_sheets(reports_df, key)
        tables.replace(
            reports=reports_df.drop("sheets"),
            sheets=sheets.drop("table"),
            cells=reports.explode_report_cells(sheets, key),
        )
    return tables


def run_report_tables(
    responses: DataFrame, output: str, options: Options = DEFAULT_OPTIONS
) -> TableFamily:
    """Build each run's report and write it to the report tables, fully replacing an earlier one."""
    runs = parse_runs_for_reports(responses, options)
    return store_reports(reports.build_reports(runs, options), output)


def export_report_files(
    runs: DataFrame, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Export a workbook per run and return its `report_name`, `path` and `report_bytes`.

    Files are written lazily, when the result is evaluated. They are named by run ID, so runs of the
    same ticket do not collide and a rerun overwrites its own file.
    """
    path = build_workbook_path(runs.sparkSession, folder, "run_id")
    return (
        reports.build_reports(runs, options)
        .withColumns({"path": path, "report_bytes": save_workbook(path, "sheets")})
        .drop("sheets")
    )


def run_workbook_export(
    responses: DataFrame, output: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write each run's report to a file under `workbooks` and return the full `manifest`."""
    manifest = KeyedTable(responses.sparkSession, output, "manifest", ["run_id"])
    runs = parse_runs_for_reports(responses, options)
    manifest.upsert(export_report_files(runs, f"{output}/workbooks", options))
    return manifest.current()


def verify_export(manifest: DataFrame) -> DataFrame:
    """Read back each exported workbook and join its content metrics to the manifest."""
    files = repartition_across_cores(manifest, "run_id").select(
        F.col("run_id").alias("file_id"), load_file("path").alias("workbook")
    )
    metrics = measure_reports(extract_rows(files)).withColumnRenamed(
        "file_id", "run_id"
    )
    return manifest.join(metrics, "run_id")


def get_outbox_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of items to deliver.

    Senders read it incrementally by `changed_at`, the time an item was inserted or last updated.
    """
    return KeyedTable(spark, output, "outbox", publishing.OUTBOX_KEY)


def run_publishing(
    warehouse: Warehouse, output: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Upsert comments, report uploads and failure notices into the outbox table and return it."""
    responses = warehouse["validator_responses"]
    deliveries = route_deliveries(warehouse["queue_deliveries"], options)
    items = publishing.build_outbox_items(
        build_run_comments(
            parse_runs(responses), get_tickets_with_context(warehouse, options), options
        ),
        publishing.route_reports(
            responses.dropDuplicates(["run_id"]), warehouse["service_desks"], options
        ),
        publishing.build_failure_notices(
            triage_deliveries(deliveries, warehouse, options)
        ),
        options,
    )
    outbox = get_outbox_table(warehouse.spark, output)
    outbox.recover()
    if outbox.exists():
        # Compare by hash to avoid shuffling the bodies of stored items.
        digest = F.sha2(F.to_json(F.struct(*items.columns)), 256)
        stored_digests = outbox.current().select(digest.alias("stored_digest"))
        items = items.join(
            stored_digests, digest == F.col("stored_digest"), "left_anti"
        )
    outbox.upsert(items.withColumn("changed_at", F.current_timestamp()))
    return outbox.current().drop("changed_at")
