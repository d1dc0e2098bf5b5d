"""Worker that processes queue deliveries into verdicts, reports and outbox items.

Identical work is deduplicated. A file is validated once per dataset type, regardless of how many
deliveries request it, and identical reports are encoded once and their bytes reused.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.operators import publishing
from sheetwarden.operators.audit import build_audit_events
from sheetwarden.operators.comments import FORM_CONTEXT_COLUMNS, with_comment
from sheetwarden.operators.datasets import DATASET_KEY
from sheetwarden.operators.findings import aggregate_rule_results
from sheetwarden.operators.reports import build_reports
from sheetwarden.operators.rules import STANDARD_RULES, Rule
from sheetwarden.operators.skew import repartition_across_cores, lookup_join
from sheetwarden.operators.submissions import dead_letters, route_deliveries
from sheetwarden.operators.triage import (
    READY,
    RETRYABLE_STATUSES,
    mark_postponed,
    triage_deliveries,
)
from sheetwarden.operators.validation import Validation, validate
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.plans.logs import ms_since, write_audit
from sheetwarden.plans.reporting import store_reports, export_report_files
from sheetwarden.plans.validation import open_datasets
from sheetwarden.sources.files import copy_file, build_workbook_path
from sheetwarden.sources.keyed import TableFamily
from sheetwarden.sources.pruning import build_id_pushdown_filter
from sheetwarden.sources.sinks import append_new, run_concurrently, filter_new_rows
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize, scratch_scope

REPORT_KEY = ("issue_key", *DATASET_KEY)
# The columns that fully determine a report and its comment.
_RUN_KEY = (*REPORT_KEY, "file_name", *FORM_CONTEXT_COLUMNS)
_FINDING_KEY = ("delivery_id", "bucket", "seq")
_REPORT_COLUMNS = (
    "delivery_id",
    "issue_key",
    "project_key",
    "report_name",
    "path",
    "report_bytes",
)
_UPLOAD_COLUMNS = ("delivery_id", "issue_key", "route", "desk_id", "portal_refused")
_UPLOAD_ROUTES = ("portal_up", "standard_up")


@dataclass(frozen=True)
class Worker:
    """Processes deliveries against a warehouse and writes the following tables under `output`.

    * `outcomes`: the outcome of each delivery. Written last, so it acts as the completion marker.
      If a workbook runs out of memory, its deliveries are marked `postponed` and flagged for retry.
    * `dead_letters`: deliveries that are malformed or have exhausted their retries.
    * `findings` and `reports`: the findings and report path of each validated delivery.
    * `violations`: every violation per validated file and type, regardless of the report's size
      limit. Join findings to it on `validation_id`, `rule` and `sheet_name`, plus `column_name`
      if the finding has one. A file that is revalidated with the same violations gets the same
      id, and its violations are not stored again.
    * `outbox`: comments, report uploads and failure notices to deliver.
    * `uploads`: the final upload route of each report.
    * `audit` and `audit_totals`: JSON log lines, written after the tables above. `audit` is
      gzipped because it would otherwise be larger than all other outputs combined.

    `receipts` has at most one row per `delivery_id`. Its `portal_up` and `standard_up` columns say
    whether that route accepts the report; null counts as a rejection. Without a receipt, both
    routes accept. For receipts that only arrive after sending, pass
    `streaming.worker.read_report_stream` to the upload settlement.

    If `batch` is set, the worker writes to the `batch=<number>` partition of each table.
    """

    warehouse: Warehouse
    output: str
    options: Options = DEFAULT_OPTIONS
    rules: Sequence[Rule] = STANDARD_RULES
    batch: int | None = None
    receipts: DataFrame | None = None

    def run(self, deliveries: DataFrame) -> DataFrame:
        """Process each delivery that has no outcome yet, independently, and return `outcomes`."""
        routed = route_deliveries(deliveries, self.options)
        pending = filter_new_rows(routed, self._path("outcomes"), ["delivery_id"])
        self.process(triage_deliveries(pending, self.warehouse, self.options))
        return self.read("outcomes")

    def report_tables(self, deliveries: DataFrame) -> TableFamily:
        """Store the report contents as tables instead of workbooks, without publishing anything.

        The tables are those of `get_report_tables`, keyed by `REPORT_KEY`, under `report_tables`.
        """
        routed = route_deliveries(deliveries, self.options)
        with scratch_scope():
            triaged = triage_deliveries(routed, self.warehouse, self.options)
            ready = materialize(triaged.where(F.col("status") == READY))
            validation = validate(open_datasets(self.warehouse, ready), self.rules)
            runs = self._runs(validation, ready).withColumn(
                "run_id", F.struct(*REPORT_KEY)
            )
            reports = build_reports(
                validation.for_reports(runs, self.options), self.options
            )
            keyed_reports = reports.select("run_id.*", "report_name", "sheets")
            return store_reports(
                keyed_reports, f"{self.output}/report_tables", REPORT_KEY
            )

    def read(self, table: str) -> DataFrame:
        """Read all partitions of a Parquet output table."""
        return self.warehouse.spark.read.parquet(f"{self.output}/{table}")

    def read_earlier(self, table: str) -> DataFrame | None:
        """Read the rows that previous batches wrote to a table, or None if there is no such batch."""
        return (
            self.read(table).where(F.col("batch") < self.batch) if self.batch else None
        )

    def process(self, triaged: DataFrame) -> None:
        """Validate, report and publish triaged deliveries. A rerun writes no duplicate rows."""
        start_time = time.monotonic()
        audit_paths = self._path("audit"), self._path("audit_totals")
        with scratch_scope():
            triaged = materialize(triaged)
            ready = triaged.where(F.col("status") == READY)
            datasets = open_datasets(self.warehouse, ready)
            if datasets.postponed is not None:
                triaged = mark_postponed(triaged, datasets.postponed)
            validation = validate(datasets, self.rules)
            runs = materialize(self._runs(validation, ready))
            elapsed_ms = {"validate": ms_since(start_time)}

            delivery_reports = materialize(self._serve(validation, runs, ready))
            routed = self._route(delivery_reports)
            ids = validation.ids()
            violations = self._unstored(
                lookup_join(validation.violations, ids, DATASET_KEY, "inner"), runs
            )
            run_concurrently(
                self.warehouse.spark,
                lambda: self._add(
                    "outbox", self._outbox(triaged, routed), publishing.OUTBOX_KEY
                ),
                lambda: self._add("uploads", routed.select(*_UPLOAD_COLUMNS)),
                lambda: self._add(
                    "findings",
                    _build_findings(delivery_reports, runs, ids),
                    _FINDING_KEY,
                ),
                lambda: self._add("violations", violations, violations.columns),
                lambda: self._add("reports", delivery_reports.select(*_REPORT_COLUMNS)),
                lambda: self._add("dead_letters", dead_letters(triaged, self.options)),
            )
            elapsed_ms["publish"] = ms_since(start_time)
            write_audit(
                build_audit_events(triaged, elapsed_ms),
                *audit_paths,
                start_time,
                "gzip",
            )
            self._add("outcomes", _build_outcomes(triaged, delivery_reports))

    def durations(self) -> DataFrame:
        """Return `validation_ms` and `total_ms` for each validated delivery from the audit trail."""
        schema = "delivery_id bigint, stage string, duration_ms bigint"
        events = self.warehouse.spark.read.json(f"{self.output}/audit", schema).dropna()
        by_stage = events.groupBy("delivery_id").pivot("stage", ["validate", "publish"])
        return by_stage.max("duration_ms").toDF(
            "delivery_id", "validation_ms", "total_ms"
        )

    def _runs(self, validation: Validation, ready: DataFrame) -> DataFrame:
        """Return one run per distinct report, using its lowest `delivery_id` as the `run_id`."""
        dataset_runs = validation.runs(self.options).drop(
            "results", "issue_key", "file_name"
        )
        requested_runs = ready.groupBy(*_RUN_KEY).agg(
            F.min("delivery_id").alias("run_id")
        )
        return lookup_join(requested_runs, dataset_runs, DATASET_KEY, "inner")

    def _serve(
        self, validation: Validation, runs: DataFrame, ready: DataFrame
    ) -> DataFrame:
        """Write the reports and return each delivery with its verdict, comment and workbook path.

        Each run's workbook is written for its first delivery, and the others reuse its bytes.
        Only paths are joined, so the copies of a report are distributed across all tasks.
        """
        folder = f"{self.output}/workbooks"
        detailed_runs = repartition_across_cores(
            validation.for_reports(runs, self.options), "run_id"
        )
        report_files = export_report_files(detailed_runs, folder, self.options)
        with_comments = with_comment(
            aggregate_rule_results(runs).join(report_files, "run_id"), self.options
        )
        verdict_columns = ["success", "violations", "comment_json"]
        reports = with_comments.select(
            *report_files.columns, *_RUN_KEY, *verdict_columns
        )
        requests = ready.select("delivery_id", "project_key", *_RUN_KEY)
        target_path = build_workbook_path(self.warehouse.spark, folder, "delivery_id")
        joined = lookup_join(requests, reports, _RUN_KEY, "inner")
        return repartition_across_cores(joined, "delivery_id").withColumn(
            "path", copy_file("path", target_path)
        )

    def _route(self, delivery_reports: DataFrame) -> DataFrame:
        route_flags = dict.fromkeys(_UPLOAD_ROUTES, F.lit(True))
        if self.receipts is not None:
            receipts = self.receipts.select(
                "delivery_id", F.struct(*_UPLOAD_ROUTES).alias("receipt")
            )
            delivery_reports = delivery_reports.join(receipts, "delivery_id", "left")
            route_flags = {
                route: F.isnull("receipt") | F.col("receipt")[route]
                for route in _UPLOAD_ROUTES
            }
        per_delivery = delivery_reports.withColumns(
            {"run_id": F.col("delivery_id"), **route_flags}
        )
        return publishing.route_reports(
            per_delivery, self.warehouse["service_desks"], self.options
        )

    def _unstored(self, violations: DataFrame, files: DataFrame) -> DataFrame:
        if (previous := self.read_earlier("violations")) is None:
            return violations
        stored_ids = (
            previous.where(build_id_pushdown_filter(files, "file_id"))
            .select("validation_id")
            .distinct()
        )
        return lookup_join(violations, stored_ids, ["validation_id"], "left_anti")

    def _outbox(self, triaged: DataFrame, routed: DataFrame) -> DataFrame:
        notices = publishing.build_failure_notices(triaged)
        if (previous := self.read_earlier("outbox")) is not None:
            # A message can be redelivered in a later batch, so deduplicate notices across batches.
            notices = publishing.filter_unsent_notices(notices, previous)
        return publishing.build_outbox_items(routed, routed, notices, self.options)

    def _add(
        self, table: str, rows: DataFrame, key: Sequence[str] = ("delivery_id",)
    ) -> None:
        append_new(rows, self._path(table), key)

    def _path(self, table: str) -> str:
        partition = "" if self.batch is None else f"/batch={self.batch}"
        return f"{self.output}/{table}{partition}"


def _build_findings(
    delivery_reports: DataFrame, runs: DataFrame, ids: DataFrame
) -> DataFrame:
    runs_with_ids = lookup_join(
        runs.select("run_id", *DATASET_KEY, "findings"), ids, DATASET_KEY
    )
    findings = runs_with_ids.select(
        "run_id", *DATASET_KEY, F.inline("findings"), "validation_id"
    )
    deliveries = delivery_reports.select("delivery_id", "run_id")
    return lookup_join(deliveries, findings, ["run_id"], "inner").drop("run_id")


def _build_outcomes(triaged: DataFrame, delivery_reports: DataFrame) -> DataFrame:
    verdicts = delivery_reports.select(
        "delivery_id", *DATASET_KEY, "success", "violations"
    )
    outcome = F.when(F.col("success"), "passed").when(~F.col("success"), "failed")
    return (
        triaged.drop(*DATASET_KEY)
        .join(verdicts, "delivery_id", "left")
        .select(
            "delivery_id",
            "message_id",
            "issue_key",
            F.coalesce(outcome, "status").alias("outcome"),
            *DATASET_KEY,
            "violations",
            F.col("status").isin(*RETRYABLE_STATUSES).alias("retry"),
            "force_revalidation",
        )
    )
