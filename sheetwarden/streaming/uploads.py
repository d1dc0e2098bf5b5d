"""Update the outbox as upload receipts arrive.

Reports and receipts are matched in a stream-stream join, so either may arrive first, by any number
of batches. A separate sender consumes the `outstanding` uploads and `released` comments; this
module sends nothing.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetwarden.operators import uploads
from sheetwarden.operators.publishing import is_oversize, with_desk_id
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.sources.keyed import TableFamily
from sheetwarden.sources.sinks import append_new
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize, scratch_scope
from sheetwarden.streaming.runner import process_batches, build_stream_writer

# Batches per `batch_counts` partition. A replayed batch only checks its partition for duplicates.
_BATCHES_PER_PAGE = 100


def get_settlement_tables(spark: SparkSession, output: str) -> TableFamily:
    """Return the per-run `upload_progress` and `outbox` tables (see `uploads.build_upload_items`)."""
    return TableFamily(spark, output, head="upload_progress", key=["run_id"])


def batch_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read per-`batch_id` counts of `reports` and `receipts` received and uploads `outstanding`."""
    return spark.read.parquet(f"{output}/batch_counts").drop("page")


def start_settlement(
    reports: DataFrame,
    receipts: DataFrame,
    warehouse: Warehouse,
    output: str,
    interval: str | None = None,
    options: Options = DEFAULT_OPTIONS,
    patience: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the settlement tables from streams of reports and receipts.

    The streams must have the schemas of `uploads.extract_reports` and `uploads.extract_receipts`.

    A refused portal upload falls back to exactly one standard upload. Duplicates and unneeded
    receipts have no effect. If the `patience` timeout is set, each batch also expires uploads that
    have been pending for longer; otherwise, call `time_out_uploads` while the stream is stopped.
    """
    spark = warehouse.spark
    tables = get_settlement_tables(warehouse.spark, output)
    reports = uploads.extract_reports(reports)
    receipts = receipts.select("run_id", "route", "accepted")
    events_df = (
        reports.join(receipts, "run_id")
        .withColumn("kind", F.lit("match"))
        .unionByName(
            reports.withColumn("kind", F.lit("reports")), allowMissingColumns=True
        )
        .unionByName(
            receipts.select(F.lit("receipts").alias("kind")), allowMissingColumns=True
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        now = datetime.now(UTC)
        updates_df = materialize(
            _aggregate_run_updates(batch, warehouse, options), spark
        )
        existing_df = tables.rows_for(
            updates_df, like=updates_df.withColumn("issued_at", F.lit(now))
        )
        _write_progress(
            tables, uploads.advance_upload_state(updates_df, existing_df, F.lit(now))
        )
        if patience is not None:
            time_out_uploads(spark, output, issued_before=now - patience)

        outstanding_count = (
            tables["outbox"].where(F.col("state") == uploads.OUTSTANDING).count()
        )
        counts_df = batch.agg(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            *(
                F.count_if(F.col("kind") == kind).alias(kind)
                for kind in ("reports", "receipts")
            ),
            F.lit(outstanding_count).cast("bigint").alias("outstanding"),
        )
        partition_path = f"{output}/batch_counts/page={batch_id // _BATCHES_PER_PAGE}"
        append_new(counts_df, partition_path, ["batch_id"])

    return process_batches(
        events_df,
        build_stream_writer(events_df, output, "settlement", interval),
        process_batch,
    )


def time_out_uploads(
    spark: SparkSession, output: str, issued_before: datetime | None = None
) -> None:
    """Expire the outstanding uploads issued before `issued_before`.

    An expired portal upload falls back to a standard one. Without a cutoff, no further receipts are
    expected, so the fallback also expires unless its receipt has already arrived.
    """
    tables = get_settlement_tables(spark, output)
    now = F.lit(datetime.now(UTC))
    is_overdue = (
        F.col("issued_at") < F.lit(issued_before) if issued_before else F.lit(True)
    )
    for _ in range(1 if issued_before else len(uploads.ROUTES)):
        overdue_df = tables["upload_progress"].where(
            uploads.pending_route().isNotNull() & is_overdue
        )
        _write_progress(tables, uploads.timed_out(overdue_df, now))


def _aggregate_run_updates(
    batch: DataFrame, warehouse: Warehouse, options: Options
) -> DataFrame:
    """Aggregate the batch to one row per run. If receipts conflict, `accepted` takes precedence."""
    status = F.when(F.col("accepted"), "accepted").when(~F.col("accepted"), "refused")
    route_statuses = (
        F.min(F.when(F.col("route") == route, status)).alias(route)
        for route in uploads.ROUTES
    )
    report = F.min(F.struct("issue_key", "project_key", "report_bytes")).alias("report")
    runs_df = (
        batch.where("kind != 'receipts'")
        .groupBy("run_id")
        .agg(report, *route_statuses)
        .select("run_id", "report.*", *uploads.ROUTES)
        .withColumn("fits", ~is_oversize(options).eqNullSafe(True))
    )
    return with_desk_id(runs_df, warehouse["service_desks"])


def _write_progress(tables: TableFamily, progress_df: DataFrame) -> None:
    with scratch_scope():
        changed_df = materialize(progress_df)
        tables.replace(
            upload_progress=changed_df, outbox=uploads.build_upload_items(changed_df)
        )
