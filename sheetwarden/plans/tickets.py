"""Incremental load jobs for the ticket tables.

Loads may overlap, repeat and arrive in any order. Each load is atomic, reads only the buckets that
contain its tickets, and skips the write if it has no new data.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.operators.responses import has_passed, parse_runs
from sheetwarden.operators.skew import lookup_join
from sheetwarden.operators.status import (
    RUN_ORDER,
    get_latest_statuses,
    build_status_history,
)
from sheetwarden.operators.tickets import merge_snapshots
from sheetwarden.sources.keyed import KeyedTable, TableFamily
from sheetwarden.sources.workspace import materialize, scratch_scope

_TICKET_KEY = ["issue_key"]


def get_ticket_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each ticket's current snapshot and first fetch time."""
    return KeyedTable(spark, output, "tickets", _TICKET_KEY)


def load_snapshots(snapshots: DataFrame, output: str) -> KeyedTable:
    """Upsert snapshots into the ticket table. An older fetch never overwrites a newer one."""
    tickets = get_ticket_table(snapshots.sparkSession, output)
    tickets.recover()
    if tickets.exists():
        existing = tickets.rows_for(_select_ticket_keys(snapshots))
        compare_columns = [*_TICKET_KEY, "snapshot_id", "first_fetched_at"]
        tickets.upsert(
            lookup_join(
                merge_snapshots(snapshots, existing),
                existing,
                compare_columns,
                "left_anti",
            )
        )
    else:
        tickets.upsert(merge_snapshots(snapshots))
    return tickets


def get_status_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each ticket's latest verdict, run count and last pass.

    The underlying runs are stored alongside it in `counted_runs`.
    """
    return KeyedTable(spark, output, "statuses", _TICKET_KEY)


def load_responses(responses: DataFrame, output: str) -> KeyedTable:
    """Update the status table from validator responses, deduplicating runs across loads."""
    statuses = get_status_table(responses.sparkSession, output)
    parsed_runs = parse_runs(responses, graded=True)
    incoming_runs = parsed_runs.select(
        *_TICKET_KEY, *RUN_ORDER, "success", "parse_tier"
    )
    with scratch_scope():
        runs = _get_runs_to_recompute(statuses, "counted_runs", incoming_runs)
        statuses.replace(statuses=get_latest_statuses(runs), counted_runs=runs)
    return statuses


def get_transition_tables(spark: SparkSession, output: str) -> TableFamily:
    """The `tickets`, their `runs` and their `history` between Approved and Needs Revision."""
    return TableFamily(spark, f"{output}/transitions", head="tickets", key=_TICKET_KEY)


def load_transitions(responses: DataFrame, output: str) -> TableFamily:
    """Add new runs to the transition tables and recompute the full history of affected tickets."""
    tables = get_transition_tables(responses.sparkSession, output)
    incoming_runs = parse_runs(responses).select(
        *_TICKET_KEY, *RUN_ORDER, has_passed().alias("passed")
    )
    with scratch_scope():
        runs = _get_runs_to_recompute(tables, "runs", incoming_runs)
        tables.replace(
            tickets=_select_ticket_keys(runs),
            runs=runs,
            history=build_status_history(runs),
        )
    return tables


def _select_ticket_keys(df: DataFrame) -> DataFrame:
    return df.select(*_TICKET_KEY).distinct()


def _get_runs_to_recompute(
    tables: TableFamily, table_name: str, incoming_runs: DataFrame
) -> DataFrame:
    """Return all existing and new runs of tickets with an incoming run not yet in `table_name`."""
    incoming_runs = materialize(incoming_runs)
    if not tables.exists():
        return incoming_runs
    existing_runs = tables.rows_for(
        _select_ticket_keys(incoming_runs), table=table_name
    )
    new_runs = incoming_runs.join(existing_runs, "run_id", "left_anti")
    return materialize(
        lookup_join(
            existing_runs, _select_ticket_keys(new_runs), _TICKET_KEY, "left_semi"
        ).unionByName(new_runs)
    )


def split_by_id_range(
    df: DataFrame, id_column: str, num_ranges: int
) -> list[DataFrame]:
    """Split `df` into `num_ranges` consecutive ID ranges of similar size for a batched backfill."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = df.agg(F.percentile_approx(id_column, quantiles)).first()[0] or [
        0
    ] * len(quantiles)
    bound_filters = [
        F.lit(False),
        *(F.col(id_column) <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        df.where(~lower & upper) for lower, upper in itertools.pairwise(bound_filters)
    ]
