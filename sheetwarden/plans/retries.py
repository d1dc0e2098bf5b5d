"""Retry an external validator for each message until it gets a verdict or is dead-lettered."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.operators import publishing
from sheetwarden.operators.datasets import DATASET_KEY
from sheetwarden.operators.findings import bucket_counts
from sheetwarden.operators.responses import has_passed, parse_runs
from sheetwarden.operators.skew import lookup_join
from sheetwarden.operators.submissions import PAYLOAD_FIELDS, route_deliveries
from sheetwarden.operators.triage import READY, triage_deliveries
from sheetwarden.operators.validators import Validator
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.plans.outside_validation import call_validator
from sheetwarden.sources.folders import Folder
from sheetwarden.sources.sinks import append, append_new, run_concurrently
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize, scratch_scope

_ATTEMPT_KEY = (*DATASET_KEY, "attempt_no")
_RUN_COLUMNS = (
    "message_id",
    "issue_key",
    "project_key",
    *DATASET_KEY,
    "finished_at",
    "response",
)


@dataclass(frozen=True)
class RetryJob:
    """Calls a validator for each message with retries, and maintains these tables under `output`.

    * `attempts`: every attempt with its `outcome`, `duration_ms` and any error. Its `status` is
      `done` if there is a response, `dead` once `options.max_retries` is reached, else `retry`.
    * `responses`: compatible with `validator_responses`, using the delivery ID as the run ID.
    * `dead_letters`: the payload and error of each dead message.
    * `outbox`: one failure notice per dead message.

    `validators` holds one validator per attempt, so retries can be given more resources. The last
    one is reused for all further attempts. Each call runs in its own process with a timeout of
    `options.call_seconds`, and messages with the same file and dataset type share a call.

    `attempts` is written first and the other tables are derived from it, so the job can be
    interrupted at any point. It resumes from the recorded attempt count and never calls the
    validator for a message that is done or dead.
    """

    warehouse: Warehouse
    validators: Sequence[Validator]
    output: str
    options: Options = DEFAULT_OPTIONS

    def run(self, deliveries: DataFrame) -> DataFrame:
        """Process each message with a stored workbook until done or dead, and return `attempts`."""
        with scratch_scope():
            messages, has_pending = materialize(self._messages(deliveries)), True
            while has_pending:
                has_pending = self._attempt(messages)
        self._settle()
        return self.read("attempts")

    def read(self, table: str) -> DataFrame:
        """Read one of the job's output tables."""
        return self.warehouse.spark.read.parquet(f"{self.output}/{table}")

    def _messages(self, deliveries: DataFrame) -> DataFrame:
        """Deduplicate by message, keeping the first delivery that resolves to a stored workbook."""
        routed = route_deliveries(deliveries, self.options)
        routed = routed.withColumn("payload", F.struct(*PAYLOAD_FIELDS))
        ready = triage_deliveries(routed, self.warehouse, self.options).where(
            F.col("status") == READY
        )
        stored_files = (
            self.warehouse["dataset_files"].dropna(subset="workbook").select("file_id")
        )
        delivery = F.struct(
            "delivery_id", "issue_key", "project_key", *DATASET_KEY, "payload", "body"
        )
        by_message = lookup_join(ready, stored_files, ["file_id"], "left_semi").groupBy(
            "message_id"
        )
        return by_message.agg(F.min(delivery).alias("first")).select(
            "message_id", "first.*"
        )

    def _attempt(self, messages: DataFrame) -> bool:
        """Run and record one attempt per pending message. Return whether any need a retry."""
        with scratch_scope():
            pending = materialize(self._due(messages))
            requests = pending.groupBy(*_ATTEMPT_KEY).agg(
                F.min("delivery_id").alias("run_id")
            )
            calls = call_validator(
                self.warehouse, requests, self.validators, self.options
            )
            verdict = (
                F.when(has_passed(), "passed").otherwise("failed").alias("verdict")
            )
            error_count = (
                bucket_counts()["errors"].cast("bigint").alias("error_findings")
            )
            verdicts = parse_runs(calls.dropna(subset="response")).select(
                "run_id", verdict, error_count
            )
            status = (
                F.when(F.isnotnull("verdict"), "done")
                .when(F.col("attempt_no") >= self.options.max_retries, "dead")
                .otherwise("retry")
            )
            results = calls.join(verdicts, "run_id", "left").withColumns(
                {"outcome": F.coalesce("verdict", "ending"), "status": status}
            )
            results = materialize(results.drop("run_id", "verdict", "ending"))
            append(
                lookup_join(pending, results, _ATTEMPT_KEY, "inner"),
                f"{self.output}/attempts",
            )
            return not results.where("status = 'retry'").isEmpty()

    def _due(self, messages: DataFrame) -> DataFrame:
        if not Folder(self.warehouse.spark, f"{self.output}/attempts").has_data():
            return messages.withColumn("attempt_no", F.lit(1))
        latest_attempt = F.max(F.struct("attempt_no", "status")).alias("last")
        latest_by_message = (
            self.read("attempts").groupBy("message_id").agg(latest_attempt)
        )
        return (
            messages.join(latest_by_message, "message_id", "left")
            .where("last IS NULL OR last.status = 'retry'")
            .withColumn("attempt_no", F.zeroifnull("last.attempt_no") + 1)
            .drop("last")
        )

    def _settle(self) -> None:
        attempts = self.read("attempts")
        completed = attempts.where("status = 'done'")
        responses = completed.select(
            F.col("delivery_id").alias("run_id"), *_RUN_COLUMNS
        )
        exhausted = attempts.where("status = 'dead'").withColumns(
            {
                "dequeue_count": F.col("attempt_no").cast("bigint"),
                "delivered_at": F.col("finished_at"),
                "status": F.lit("exhausted"),
            }
        )
        dead_letters = exhausted.select(
            "delivery_id",
            F.col("message_id").alias("original_message_id"),
            "dequeue_count",
            F.col("finished_at").alias("failed_at"),
            "error_type",
            "error_message",
            "payload",
            F.col("body").alias("raw_body"),
        )
        notices = publishing.build_notice_items(
            publishing.build_failure_notices(exhausted)
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: append_new(responses, f"{self.output}/responses", ["message_id"]),
            lambda: append_new(
                dead_letters, f"{self.output}/dead_letters", ["original_message_id"]
            ),
            lambda: append_new(notices, f"{self.output}/outbox", publishing.OUTBOX_KEY),
        )
