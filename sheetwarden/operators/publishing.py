"""Build outbox items for tickets: report uploads, comments and failure notices.

This module never calls the ticket system. A sender outside Spark drains the outbox.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import map_values
from sheetwarden.functions.rich_text import STRONG, document, paragraph, render, text
from sheetwarden.functions.text import fill_null
from sheetwarden.operators.reports import report_name
from sheetwarden.operators.skew import lookup_join, with_running_aggregates
from sheetwarden.options import DEFAULT_OPTIONS, MIB, Options

OUTBOX_KEY = ("kind", "source_ref")
_ITEM_FIELDS = {
    "route": "string",
    "desk_id": "bigint",
    "file_name": "string",
    "body": "string",
}

# The notice kind for each delivery failure status, and the message for `no_dataset` notices.
_NOTICE_KINDS = {
    "malformed": "gave_up",
    "exhausted": "gave_up",
    "no_dataset": "no_dataset",
}
_NO_DATASET_MESSAGE = (
    "Failed to download dataset. No valid Excel attachment or repository link found."
)


def is_oversize(options: Options = DEFAULT_OPTIONS) -> Column:
    """Return whether a run's report exceeds the upload size limit; null if its size is unknown."""
    return F.col("report_bytes") > options.max_file_bytes


def size_in_mib() -> Column:
    """Format a run's report size in MiB to one decimal place, rounding half to even."""
    return F.bround(F.col("report_bytes").cast("decimal(25,5)") / MIB, 1).cast("string")


def with_desk_id(runs: DataFrame, desks: DataFrame) -> DataFrame:
    """Add the `desk_id` of each run's project; null if the project has no portal desk."""
    desk_lookup = desks.where(F.col("project_key") != "").select(
        "project_key", "desk_id"
    )
    return lookup_join(runs, desk_lookup, ["project_key"])


def route_reports(
    runs: DataFrame, desks: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Add each report's `route`: oversize, portal (with `desk_id`), standard or failed.

    `portal_refused` is true if the portal route was attempted and failed.
    """
    oversize = is_oversize(options)
    route = (
        F.when(oversize, "oversize")
        .when(F.col("desk_id").isNotNull() & F.col("portal_up"), "portal")
        .when(F.col("standard_up"), "standard")
        .otherwise("failed")
    )
    return with_desk_id(runs, desks).withColumns(
        {
            "route": route,
            "desk_id": F.when(route == "portal", F.col("desk_id")),
            "size_text": F.when(oversize, size_in_mib()),
            "portal_refused": F.col("desk_id").isNotNull()
            & route.isin("standard", "failed"),
        }
    )


def get_receipts_as_of(deliveries: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the worker's upload receipts by as-of joining deliveries to runs.

    Each delivery takes its route availability from the latest run that finished at or before it.
    The result has `delivery_id`, `receipt_run_id`, `portal_up` and `standard_up`.
    """
    receipt = F.struct(
        F.col("run_id").alias("receipt_run_id"), "portal_up", "standard_up"
    )
    run_events = responses.select(
        F.col("finished_at").alias("at"), "run_id", receipt.alias("seen")
    )
    delivery_events = deliveries.select(
        F.col("delivered_at").alias("at"), "delivery_id"
    ).distinct()
    # Runs have a null `delivery_id`, so they sort before deliveries with the same timestamp.
    timeline = run_events.unionByName(delivery_events, allowMissingColumns=True)
    order_cols = ["at", "delivery_id", "run_id"]
    forward_filled = with_running_aggregates(
        timeline, [], order_cols, latest={"last": F.col("seen")}
    )
    return forward_filled.dropna(subset=["delivery_id", "last"]).select(
        "delivery_id", "last.*"
    )


def build_failure_notices(triaged: DataFrame) -> DataFrame:
    """Build one notice per message and failure kind, using the earliest matching delivery."""
    first_failure = F.min(
        F.struct("delivered_at", "delivery_id", "issue_key", "dequeue_count")
    )
    attempts = fill_null(F.col("first.dequeue_count").cast("string"), "None")
    text_by_kind = {
        "gave_up": F.concat(
            F.lit("Validation failed after "), attempts, F.lit(" attempts.")
        ),
        "no_dataset": _NO_DATASET_MESSAGE,
    }
    return (
        triaged.where(F.col("status").isin(*_NOTICE_KINDS))
        .groupBy("message_id", map_values("status", _NOTICE_KINDS).alias("kind"))
        .agg(first_failure.alias("first"))
        .select(
            "message_id",
            "kind",
            "first.delivery_id",
            "first.issue_key",
            map_values("kind", text_by_kind).alias("notice_text"),
        )
    )


def filter_unsent_notices(notices: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return the notices from `build_failure_notices` that are not yet in the outbox."""
    sent_notices = outbox.where(F.col("kind").isin(*_NOTICE_KINDS.values()))
    sent_keys = sent_notices.select("kind", F.col("source_ref").alias("message_id"))
    return notices.join(sent_keys, ["kind", "message_id"], "left_anti")


def build_outbox_items(
    comments: DataFrame,
    routed_reports: DataFrame,
    notices: DataFrame,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build an outbox item for each comment, uploadable report and failure notice."""
    uploads = routed_reports.where(F.col("route").isin("portal", "standard"))
    upload_fields = {"route": F.col("route"), "desk_id": F.col("desk_id")}
    file_name = report_name(options)
    return (
        _to_outbox_items(
            comments, F.lit("comment"), "run_id", body=F.col("comment_json")
        )
        .unionByName(
            _to_outbox_items(
                uploads, F.lit("report"), "run_id", file_name=file_name, **upload_fields
            )
        )
        .unionByName(build_notice_items(notices))
    )


def build_notice_items(notices: DataFrame) -> DataFrame:
    """Convert the output of `build_failure_notices` to outbox items."""
    body = render(document(paragraph(text(F.col("notice_text"), STRONG))))
    return _to_outbox_items(notices, F.col("kind"), "message_id", body=body)


def _to_outbox_items(
    rows: DataFrame, kind: Column, source: str, **values: Column
) -> DataFrame:
    return rows.select(
        kind.alias("kind"),
        F.col(source).cast("string").alias("source_ref"),
        "issue_key",
        *(
            values.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in _ITEM_FIELDS.items()
        ),
    )
