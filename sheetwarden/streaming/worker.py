"""Run the worker as a streaming job, using its earlier reports in the freshness check."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetwarden.operators.submissions import route_deliveries
from sheetwarden.operators.triage import (
    filter_to_delivery_tickets,
    skip_already_reported,
    triage_deliveries,
)
from sheetwarden.plans.worker import Worker
from sheetwarden.sources.folders import Folder
from sheetwarden.sources.workspace import materialize
from sheetwarden.streaming.runner import process_batches, build_stream_writer

_REPORT_SCHEMA = (
    "delivery_id bigint, issue_key string, project_key string, report_bytes bigint"
)


def start_worker(
    deliveries: DataFrame, worker: Worker, interval: str | None = None
) -> StreamingQuery:
    """Process a stream of deliveries against the current state of the warehouse in each batch.

    Once a ticket has a report from this job, its later deliveries are skipped unless forced. Each
    batch writes to its own partition of the worker's tables, so a replay only checks that partition.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_worker = replace(worker, batch=batch_id)
        triaged_df = triage_deliveries(
            batch_df,
            filter_to_delivery_tickets(batch_df, worker.warehouse),
            worker.options,
        )
        prior_reports_df = batch_worker.read_earlier("reports")
        batch_worker.process(
            skip_already_reported(
                materialize(triaged_df), prior_reports_df, worker.options
            )
        )

    routed_df = route_deliveries(deliveries, worker.options)
    return process_batches(
        routed_df,
        build_stream_writer(routed_df, worker.output, "worker", interval),
        process_batch,
    )


def read_report_stream(worker: Worker) -> DataFrame:
    """Read a worker's reports as a stream for `start_settlement`, with `delivery_id` as `run_id`."""
    spark = worker.warehouse.spark
    path = f"{worker.output}/reports"
    Folder(spark, path).create()
    reports_df = spark.readStream.load(
        path, "parquet", _REPORT_SCHEMA, recursiveFileLookup=True
    )
    return reports_df.withColumnRenamed("delivery_id", "run_id")


def summarize_ticket_activity(worker: Worker) -> DataFrame:
    """Summarize the worker's deliveries, dead letters and reports so far, per ticket."""
    is_validated = F.col("outcome").isin("passed", "failed")
    reports_df = worker.read("reports").select("delivery_id", "path")
    return (
        worker.read("outcomes")
        .join(reports_df, "delivery_id", "left")
        .groupBy("issue_key")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("outcome").isin("malformed", "exhausted")).alias(
                "dead_letters"
            ),
            F.count_if(is_validated & F.col("force_revalidation")).alias(
                "forced_reports"
            ),
            F.bool_or(is_validated).alias("published"),
            F.count("path").alias("reports"),
        )
    )
