"""The command line: run a batch job, start a stream, fit a model or look at a query."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from sheetwarden.models.dataset_type import fit_type_detector
from sheetwarden.models.record_correction import fit_correction_risk
from sheetwarden.models.run_failure import fit_failure_risk
from sheetwarden.operators.copied_interviews import copied_interviews_rule
from sheetwarden.operators.rule_packs import LIMITS_SCHEMA, extended_rules
from sheetwarden.operators.rules import STANDARD_RULES, Rule
from sheetwarden.operators.uploads import RECEIPT_SCHEMA, extract_receipts
from sheetwarden.operators.validators import Validator
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.plans import intake, logs, reporting, tickets, validation, workbooks
from sheetwarden.plans.incremental import IncrementalValidation
from sheetwarden.plans.landing import load_into_store
from sheetwarden.plans.promotion import Promotion
from sheetwarden.plans.records import RecordTables
from sheetwarden.plans.retention import load_log_lines
from sheetwarden.plans.retries import RetryJob
from sheetwarden.plans.worker import Worker
from sheetwarden.queries.catalog import get_all_queries
from sheetwarden.session import build_session, local_session
from sheetwarden.sources.dataset_store import STORED_TABLES, DatasetStore
from sheetwarden.sources.queue import build_first_deliveries, follow_queue, read_queue
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.streaming import monitors, unique_keys
from sheetwarden.streaming.intake import start_intake, start_workbook_ingest
from sheetwarden.streaming.progress import logging_batches
from sheetwarden.streaming.runner import StartedQueries, await_all
from sheetwarden.streaming.uploads import start_settlement
from sheetwarden.streaming.worker import start_worker


@dataclass(frozen=True)
class _JobArgs:
    """Job inputs and configuration resolved from the command-line arguments."""

    warehouse: Warehouse
    output: str
    options: Options
    rules: Sequence[Rule]
    args: argparse.Namespace

    def __getitem__(self, table: str) -> DataFrame:
        is_streaming = self.args.command == "stream"
        if self.args.queue and table == "queue_deliveries":
            reader = follow_queue if is_streaming else read_queue
            return build_first_deliveries(reader(self.warehouse.spark, self.args.queue))
        return self.warehouse.stream(table) if is_streaming else self.warehouse[table]

    @property
    def interval(self) -> str | None:
        return self.args.every

    @property
    def receipts(self) -> DataFrame:
        if self.args.receipts:
            return self.warehouse.spark.readStream.json(
                self.args.receipts, RECEIPT_SCHEMA
            )
        return extract_receipts(self["validator_responses"])

    @property
    def records(self) -> RecordTables | None:
        return (
            RecordTables(self.warehouse.spark, self.args.records)
            if self.args.records
            else None
        )

    @property
    def worker(self) -> Worker:
        return Worker(self.warehouse, self.output, self.options, self.rules)


_RESPONSES = "validator_responses"
_DELIVERIES = "queue_deliveries"

_JOBS: dict[str, Callable[[_JobArgs], object]] = {
    "intake": lambda job: intake.run_intake(job["webhook_requests"], job.output),
    "worker": lambda job: job.worker.run(job[_DELIVERIES]),
    "worker-reports": lambda job: job.worker.report_tables(job[_DELIVERIES]),
    "dead-letters": lambda job: intake.run_dead_lettering(
        job[_DELIVERIES], job.output, job.options
    ),
    "redrive": lambda job: intake.run_redrive(
        _JOBS["dead-letters"](job), job.warehouse, job.output, job.options
    ),
    "backfill": lambda job: intake.run_backfill(job[_RESPONSES], job.output),
    "merge-snapshots": lambda job: tickets.load_snapshots(
        job["issue_snapshots"], job.output
    ),
    "merge-statuses": lambda job: tickets.load_responses(job[_RESPONSES], job.output),
    "merge-transitions": lambda job: tickets.load_transitions(
        job[_RESPONSES], job.output
    ),
    "promote": lambda job: Promotion(job.warehouse, job.output, job.rules).load(
        job["dataset_files"]
    ),
    "land-workbooks": lambda job: workbooks.land_workbooks(
        job["dataset_files"], job.output
    ),
    "ingest-workbooks": lambda job: workbooks.run_workbook_ingest(
        job["dataset_files"], job.output
    ),
    "validate-datasets": lambda job: validation.run_dataset_validation(
        job.warehouse, job.output, job.options, job.rules, records=job.records
    ),
    "validate-workbooks": lambda job: validation.run_workbook_validation(
        job.warehouse, job.output, job.options, job.rules, records=job.records
    ),
    "load-store": lambda job: load_into_store(
        DatasetStore(job.warehouse.spark, job.output),
        *(job[table] for table in STORED_TABLES),
    ),
    "store-records": lambda job: RecordTables(job.warehouse.spark, job.output).add(
        validation.open_datasets(job.warehouse, job["dataset_files"])
    ),
    "validate-incremental": lambda job: IncrementalValidation(
        job.warehouse, job.output, job.options, job.rules
    ).load(job["dataset_files"]),
    "retry": lambda job: RetryJob(
        job.warehouse, job.args.validator, job.output, job.options
    ).run(job[_DELIVERIES]),
    "replay-cleaning-log": lambda job: validation.run_log_replay(
        job.warehouse, job.output
    ),
    "ingest-responses": lambda job: reporting.run_response_ingest(
        job[_RESPONSES], job.output
    ),
    "report-tables": lambda job: reporting.run_report_tables(
        job[_RESPONSES], job.output, job.options
    ),
    "export-reports": lambda job: reporting.run_workbook_export(
        job[_RESPONSES], job.output, job.options
    ),
    "publish": lambda job: reporting.run_publishing(
        job.warehouse, job.output, job.options
    ),
    "audit": lambda job: logs.run_stage_audit(job.warehouse, job.output, job.options),
    "ingest-logs": lambda job: logs.run_log_ingest(job["service_logs"], job.output),
    "retain-logs": lambda job: load_log_lines(
        job["service_logs"], job.output, job.options
    ),
    "redact-logs": lambda job: logs.run_log_redaction(job["service_logs"], job.output),
}

_STREAMS: dict[str, Callable[[_JobArgs], StartedQueries]] = {
    "intake": lambda job: start_intake(
        job["webhook_requests"], job.output, job.interval
    ),
    "worker": lambda job: start_worker(job[_DELIVERIES], job.worker, job.interval),
    "ingest-workbooks": lambda job: start_workbook_ingest(
        job["dataset_files"], job.output, job.interval
    ),
    "settle-uploads": lambda job: start_settlement(
        job[_RESPONSES],
        job.receipts,
        job.warehouse,
        job.output,
        job.interval,
        job.options,
        job.args.patience,
    ),
    "ledger": lambda job: monitors.start_ledger(
        job[_DELIVERIES], job.output, job.interval, job.options
    ),
    "freshness": lambda job: monitors.start_freshness(
        job["issue_snapshots"], job.output, job.interval, job.options
    ),
    "rule-totals": lambda job: monitors.start_rule_totals(
        job[_RESPONSES], job.output, job.interval
    ),
    "error-rates": lambda job: monitors.start_error_rates(
        job["service_logs"], job.output, job.interval
    ),
    "bursts": lambda job: monitors.start_request_periods(
        job["webhook_requests"], job.output, job.interval
    ),
    "extract-keys": lambda job: unique_keys.start_key_extraction(
        job["sheet_rows"], job.warehouse, job.output, job.interval
    ),
    "count-keys": lambda job: unique_keys.start_key_counting(
        job.warehouse.spark, job.output, job.interval
    ),
}

_MODEL_TRAINERS = {
    "dataset-type": fit_type_detector,
    "run-failure": fit_failure_risk,
    "record-correction": fit_correction_risk,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "run" and args.name == "retry" and not args.validator:
        parser.error("the job retry needs a --validator")
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return

    spark = local_session(args.cores) if args.cores else build_session()
    store = DatasetStore(spark, args.store) if args.store else None
    warehouse = Warehouse(spark, args.data, dict(args.table), store)
    if args.command == "query":
        result_df = get_all_queries()[args.name](spark, args.data)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)
    elif args.command == "fit":
        fit_result = _MODEL_TRAINERS[args.name](warehouse, args.output, args.cutoff)
        print(json.dumps({"model_path": fit_result.model_path, **fit_result.scores}))
    else:
        rules = STANDARD_RULES
        if args.limits:
            limits_df = spark.read.csv(
                args.limits, LIMITS_SCHEMA, header=True, mode="FAILFAST"
            )
            rules = extended_rules(limits_df)
        if args.copies:
            rules = (*rules, copied_interviews_rule(*args.copies))
        job_args = _JobArgs(warehouse, args.output, args.options, rules, args)
        if args.command == "stream":
            with logging_batches(spark, args.output):
                await_all(_STREAMS[args.name](job_args))
        else:
            _JOBS[args.name](job_args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sheetwarden", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, help_text: str, **name_kwargs: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(table=[], store=None)
        subparser.add_argument("name", **name_kwargs)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=name != "query", help="folder for the results"
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine, with so many cores"
        )
        return subparser

    add_command(
        "query",
        "show or save a query's result",
        choices=get_all_queries(),
        metavar="QUERY",
    )
    run_parser = add_command("run", "run a batch job", choices=_JOBS)
    stream_parser = add_command("stream", "run a streaming job", choices=_STREAMS)
    fit_parser = add_command(
        "fit", "train, score and save a model", choices=_MODEL_TRAINERS
    )
    for subparser in (run_parser, stream_parser, fit_parser):
        subparser.add_argument(
            "--table",
            type=_parse_location,
            action="append",
            help="NAME=PATH of a table kept elsewhere",
        )
        subparser.add_argument(
            "--store", help="take files, rows and cleaning logs from this store"
        )
    for subparser in (run_parser, stream_parser):
        subparser.add_argument(
            "--options",
            type=_options,
            default=DEFAULT_OPTIONS,
            help="TOML file of options",
        )
        subparser.add_argument("--queue", help="take deliveries from this queue folder")
        subparser.add_argument(
            "--limits", help="add the extended rules, with this CSV file of limits"
        )
        subparser.add_argument(
            "--copies",
            type=int,
            nargs=2,
            metavar=("MAX_DIFFERING", "MIN_SHARED"),
            help="add the rule on copied interviews, with these limits",
        )
    run_parser.add_argument(
        "--validator",
        type=_resolve_validator,
        action="append",
        help="MODULE:FUNCTION for the next attempt",
    )
    run_parser.add_argument(
        "--records", help="validate keys and logs in this output of store-records"
    )
    stream_parser.add_argument(
        "--receipts", help="take upload receipts from this folder of JSON lines"
    )
    stream_parser.add_argument(
        "--patience", type=_seconds, help="seconds until an upload times out"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every e.g. '1 minute'"
    )
    fit_parser.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        required=True,
        help="learn from data before this",
    )
    return parser


def _parse_location(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


def _options(path: str) -> Options:
    try:
        return Options.from_mapping(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_validator(name: str) -> Validator:
    try:
        return pkgutil.resolve_name(name)
    except (AttributeError, ImportError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
