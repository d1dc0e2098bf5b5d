"""Helpers for comparing query results with expected rows, ignoring row order."""

import json
from collections import Counter
from pathlib import Path

from sheetwarden.queries.catalog import get_all_queries
from tests.brute_force import datasets, intake, runs, service
from tests.brute_force.common import load_tables

QUERIES = get_all_queries()

# Columns with no exact expected value: free text, timings, estimates and predictions.
# `test_free_columns.py` checks their invariants instead.
IGNORED_COLUMNS = {
    "submission_normalize": ["reject_reason"],
    "submission_worker_stream": ["reports"],
    "worker_publish": ["validation_ms", "total_ms"],
    "validate_external": ["error_type", "duration_ms"],
    "workbook_export": ["size_bytes"],
    "comment_document": ["comment_json"],
    "publish_outbox": ["body"],
    "run_audit": ["logged_at"],
    "latency_quantiles": ["p50_ms", "p95_ms", "p99_ms"],
    "column_distinct_estimates": ["distinct_estimate"],
    "dataset_type_detect": ["predicted_type", "confidence"],
    "run_failure_risk": ["risk"],
    "record_correction_risk": ["risk"],
}
_JSON_COLUMNS = ("queued_body", "body", "details")


def get_brute_force_query(name):
    """Return the pure Python reference implementation of a query, or None if it has none."""
    candidates = [
        getattr(module, name, None) for module in (intake, datasets, runs, service)
    ]
    return next(filter(None, candidates), None)


def compute_expected_rows(name, folder):
    return list(get_brute_force_query(name)(load_tables(folder)))


def to_comparable_rows(name, result):
    """Convert an Arrow table to tuples, dropping ignored columns and parsing JSON columns."""
    return [
        tuple(
            json.loads(v) if v and column in _JSON_COLUMNS else v
            for column, v in row.items()
        )
        for row in result.drop_columns(IGNORED_COLUMNS.get(name, [])).to_pylist()
    ]


def collect_rows(df):
    """Collect the rows of a DataFrame as tuples, with timestamps in UTC."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(actual, expected):
    actual_counts, expected_counts = (
        Counter(tuple(map(_to_comparable, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}\n"
            f"{len(missing)} missing rows, such as {missing[:3]}"
        )


def _to_comparable(value):
    if isinstance(value, float):
        return f"{value + 0.0:.10g}"
    return json.dumps(value, default=str) if isinstance(value, dict | list) else value


def list_data_files(folder):
    """List the Parquet files under a folder recursively. Rewritten files get new names."""
    return set(Path(folder).rglob("*.parquet"))


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
