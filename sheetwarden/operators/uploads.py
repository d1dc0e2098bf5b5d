"""Track the state of a report's uploads, from the first attempt to the release of its comment.

Each run has one state row. `portal` and `standard` hold each route's outcome: `accepted`,
`refused`, `timed_out` or null. A route's first outcome is final, so no item is ever retracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.functions.text import fill_null

RECEIPT_SCHEMA = "run_id bigint, route string, accepted boolean"
ROUTES = ("portal", "standard")
OUTSTANDING = "outstanding"
TIMED_OUT = "timed_out"

_STATIC_COLUMNS = ("issue_key", "desk_id", "fits")


def extract_reports(responses_df: DataFrame) -> DataFrame:
    """Return the report to upload for each validator run."""
    return responses_df.select("run_id", "issue_key", "project_key", "report_bytes")


def extract_receipts(responses_df: DataFrame) -> DataFrame:
    """Unpivot upload results into one `accepted` flag per `run_id` and `route`, dropping nulls."""
    receipts = (
        struct_of(route=F.lit(route), accepted=f"{route}_up") for route in ROUTES
    )
    return responses_df.select("run_id", F.inline(F.array(*receipts))).dropna(
        subset="accepted"
    )


def is_upload_issued(route: str) -> Column:
    """Return whether a run has an upload on this route. `standard` is also the portal's fallback."""
    has_desk = F.isnotnull("desk_id")
    portal_failed = fill_null("portal").isin("refused", TIMED_OUT)
    return F.col("fits") & (
        has_desk if route == "portal" else ~has_desk | portal_failed
    )


def pending_route() -> Column:
    """Return the route whose receipt a run is waiting for; null if no upload is pending."""
    return F.coalesce(
        *(F.when(is_upload_issued(route) & F.isnull(route), route) for route in ROUTES)
    )


def advance_upload_state(
    updates_df: DataFrame, state_df: DataFrame, now: Column
) -> DataFrame:
    """Apply `updates_df` to `state_df` and return the state of new or changed runs only.

    `issued_at` is when the run's pending upload, or its comment, became due.
    """
    previous_df = state_df.select(
        "run_id", F.struct("*", pending_route().alias("awaited")).alias("old")
    )
    previous, is_new = F.col("old"), F.isnull("old")
    static_columns = {
        name: F.when(is_new, F.col(name)).otherwise(previous[name])
        for name in _STATIC_COLUMNS
    }
    route_outcomes = {route: F.coalesce(previous[route], route) for route in ROUTES}
    has_transitioned = is_new | ~pending_route().eqNullSafe(previous["awaited"])
    return (
        updates_df.join(previous_df, "run_id", "left")
        .withColumns(static_columns | route_outcomes)
        .where(
            is_new
            | (F.array(*ROUTES) != F.array(*(previous[route] for route in ROUTES)))
        )
        .withColumn(
            "issued_at", F.when(has_transitioned, now).otherwise(previous["issued_at"])
        )
        .select("run_id", *_STATIC_COLUMNS, *ROUTES, "issued_at")
    )


def timed_out(state_df: DataFrame, now: Column) -> DataFrame:
    """Mark each waiting run's pending upload as timed out and reset `issued_at` to `now`."""
    route_outcomes = {
        route: F.when(pending_route() == route, TIMED_OUT).otherwise(F.col(route))
        for route in ROUTES
    }
    return state_df.withColumns(route_outcomes | {"issued_at": now})


def build_upload_items(state_df: DataFrame) -> DataFrame:
    """Build each run's outbox items, numbered from 1: its uploads followed by its comment.

    The comment is `waiting` while an upload is outstanding. It is `held` if the standard upload
    timed out, since the report may or may not be on the ticket. Otherwise it is `released`.
    """
    uploads = (
        F.when(
            is_upload_issued(route),
            struct_of(item=F.lit(route), state=fill_null(route, OUTSTANDING)),
        )
        for route in ROUTES
    )
    comment_state = (
        F.when(pending_route().isNotNull(), "waiting")
        .when(is_upload_issued("standard") & (F.col("standard") == TIMED_OUT), "held")
        .otherwise("released")
    )
    items = F.array_compact(
        F.array(*uploads, struct_of(item=F.lit("comment"), state=comment_state))
    )
    return state_df.select(
        "*", F.posexplode_outer(items).alias("place", "entry")
    ).select(
        "run_id",
        "entry.item",
        (F.col("place") + 1).alias("item_no"),
        "issue_key",
        F.when(F.col("entry.item") == "portal", F.col("desk_id")).alias("desk_id"),
        "entry.state",
    )
