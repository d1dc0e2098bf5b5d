"""Queries over validator responses and the reports and comments generated from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.operators import comments, details, findings, publishing, reports
from sheetwarden.operators.responses import (
    METADATA_FIELDS,
    TEXT_FIELDS,
    parse_runs,
    parse_runs_for_reports,
)
from sheetwarden.operators.submissions import route_deliveries
from sheetwarden.operators.triage import get_tickets_with_context, triage_deliveries
from sheetwarden.plans import reporting
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import create_scratch_folder


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir)["validator_responses"]


def _runs(spark: SparkSession, data_dir: str, *members: str) -> DataFrame:
    return parse_runs(_load_responses(spark, data_dir), members)


def response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses into run and finding tables; return runs with parse tier and metadata."""
    output_dir = create_scratch_folder(spark, "responses")
    runs = reporting.run_response_ingest(_load_responses(spark, data_dir), output_dir)[
        "runs"
    ]
    return runs.select("run_id", "issue_key", "parse_tier", "success", *METADATA_FIELDS)


def response_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict, metadata and finding count of each parseable response."""
    parsed_runs = _runs(spark, data_dir).where(~F.col("broken"))
    return parsed_runs.select(
        "run_id", "success", *METADATA_FIELDS, F.size("findings").alias("findings")
    )


def response_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose response failed strict parsing, with their finding counts."""
    runs = parse_runs(_load_responses(spark, data_dir), graded=True)
    malformed_runs = runs.where(F.col("parse_tier") != "strict")
    return malformed_runs.select(
        "run_id", "parse_tier", "success", F.size("findings").alias("findings")
    )


def response_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per finding. An unparseable response produces a single admin error."""
    return findings.explode_findings(_runs(spark, data_dir, *TEXT_FIELDS, "details"))


def findings_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each run's admin errors, errors, warnings and info findings in report order."""
    return findings.get_exported_findings(_runs(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's findings by bucket and return its derived and reported verdicts."""
    return findings.summarize_runs(_runs(spark, data_dir))


def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's failed checks by rule and severity."""
    return findings.count_findings_by_rule(_runs(spark, data_dir))


def passed_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and rule that passed without errors or warnings."""
    rule_results = findings.aggregate_rule_results(
        _runs(spark, data_dir).select("run_id", "findings")
    )
    return rule_results.select("run_id", F.explode("passed_rules").alias("rule"))


def passed_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and list of rules each run passed without errors or warnings."""
    return findings.summarize_passed_rules(_runs(spark, data_dir))


def finding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each report's summary sheet."""
    return reports.build_summary_rows(
        _runs(spark, data_dir, *TEXT_FIELDS, "detail_rows")
    )


def truncation_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warning at the top of the summary for each report with truncated details."""
    runs = _runs(spark, data_dir, *TEXT_FIELDS, "detail_rows").select(
        "run_id", "findings"
    )
    notice = F.col("summary")[0]
    return (
        reports.build_report_contents(runs)
        .where("truncated")
        .select(
            "run_id",
            *(notice[name].alias(name) for name in ("severity", "rule", "message")),
        )
    )


def detail_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the details of all exported findings into text cells, with no row limit."""
    return details.explode_detail_cells(
        _runs(spark, data_dir, "detail_rows", "detail_table")
    )


def detail_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how each report's detail row budget is allocated across its findings."""
    return details.summarize_detail_budget(_runs(spark, data_dir, "detail_rows"))


def detail_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's detail cells, unioned across the run's findings within the row budget."""
    sheets = reports.build_detail_sheets(
        parse_runs_for_reports(_load_responses(spark, data_dir))
    )
    return details.explode_table_cells(
        sheets, ["run_id", "rule"], "table", headers=True
    )


def detail_wide(
    spark: SparkSession,
    data_dir: str,
    rule: str = "Mandatory",
    columns: tuple[str, ...] = ("row", "uuid", "value", "expected", "details"),
) -> DataFrame:
    """Pivot one rule's details from all reports into a wide table with the given columns."""
    runs = parse_runs_for_reports(_load_responses(spark, data_dir))
    return reports.pivot_details(details.get_rule_details(runs, rule), list(columns))


def sheet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tab name of each rule's detail sheet."""
    return reports.build_detail_sheets(
        _runs(spark, data_dir, *TEXT_FIELDS, "detail_rows")
    )


def report_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's file name and provenance text."""
    return _runs(spark, data_dir).select(
        "run_id",
        reports.report_name().alias("report_name"),
        reports.cover_text().alias("cover_text"),
    )


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's report to tables and return the cells of every sheet."""
    output_dir = create_scratch_folder(spark, "reports")
    return reporting.run_report_tables(_load_responses(spark, data_dir), output_dir)[
        "cells"
    ]


def workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's report as an .xlsx file, read it back and return per-file statistics."""
    output_dir = create_scratch_folder(spark, "export")
    manifest = reporting.run_workbook_export(
        _load_responses(spark, data_dir), output_dir
    )
    return reporting.verify_export(manifest).select(
        "run_id",
        F.col("report_name").alias("file_name"),
        "sheet_list",
        "data_rows",
        "filled_cells",
        "text_length",
        F.col("report_bytes").alias("size_bytes"),
    )


def comment_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's summary comment with its key fields and section names."""
    tickets = get_tickets_with_context(Warehouse(spark, data_dir))
    return comments.build_run_comments(_runs(spark, data_dir), tickets).select(
        "run_id",
        "issue_key",
        "verdict",
        "action_text",
        "resource_text",
        "type_text",
        "blocks",
        "comment_json",
    )


def doc_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the help links for each run that did not pass."""
    return comments.get_failure_help_links(_runs(spark, data_dir))


def desk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the service desk for each run's project, if one exists."""
    runs = _load_responses(spark, data_dir).select("run_id", "project_key").distinct()
    return publishing.with_desk_id(runs, Warehouse(spark, data_dir)["service_desks"])


def publish_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publishing route for each run's report, or the reason it is not published."""
    runs = _load_responses(spark, data_dir).dropDuplicates(["run_id"])
    routed_reports = publishing.route_reports(
        runs, Warehouse(spark, data_dir)["service_desks"]
    )
    return routed_reports.select("run_id", "issue_key", "route", "desk_id", "size_text")


def failure_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notices for missing datasets and abandoned validations, deduplicated by message."""
    warehouse = Warehouse(spark, data_dir)
    return publishing.build_failure_notices(
        triage_deliveries(route_deliveries(warehouse["queue_deliveries"]), warehouse)
    )


def publish_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the idempotent publishing job twice and return the outbox, with one row per item."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = create_scratch_folder(spark, "outbox")
    reporting.run_publishing(warehouse, output_dir)
    return reporting.run_publishing(warehouse, output_dir)
