"""Tests that scans are pruned to the requested files, even when their IDs are far apart."""

import random

import pytest
from pyspark.sql import functions as F

from sheetwarden.plans.validation import open_datasets
from sheetwarden.sources.pruning import (
    compute_covering_ranges,
    build_id_pushdown_filter,
)

FILES, ROWS_PER_FILE = 20, 50


@pytest.fixture
def ids(spark):
    return lambda *values: spark.createDataFrame(
        [(file_id,) for file_id in values], "file_id bigint"
    )


@pytest.fixture
def rows(spark):
    """Return sheet rows with one Spark partition, and thus one Parquet file, per file ID."""
    return spark.range(FILES * ROWS_PER_FILE, numPartitions=FILES).select(
        F.expr(f"id div {ROWS_PER_FILE} + 1").alias("file_id"),
        F.lit("cleaned").alias("sheet_name"),
        (F.col("id") % ROWS_PER_FILE + 1).alias("row_no"),
        F.array(F.col("id").cast("string")).alias("cells"),
    )


def get_scan_metric(df, metric_name):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(metric_name).value()


def test_covering_ranges_exclude_widest_gaps(ids):
    ids_df = ids(900, 1, 2, 3, 3, None, 7, 500)
    assert compute_covering_ranges(ids_df, "file_id") == [
        (1, 3),
        (7, 7),
        (500, 500),
        (900, 900),
    ]
    assert compute_covering_ranges(ids_df, "file_id", max_ranges=2) == [
        (1, 7),
        (500, 900),
    ]
    assert compute_covering_ranges(ids_df, "file_id", max_ranges=1) == [(1, 900)]


def test_pushdown_filter_keeps_all_ids_in_large_set_with_extreme_values(ids):
    values = [
        -(2**63),
        2**63 - 1,
        *random.Random(5).sample(range(-(2**61), 2**61), 10_000),
    ]
    ids_df = ids(*values)
    assert len(compute_covering_ranges(ids_df, "file_id")) <= 32
    assert ids_df.where(build_id_pushdown_filter(ids_df, "file_id")).count() == len(
        values
    )


def test_pushdown_filter_matches_no_rows_without_ids(ids, rows):
    assert rows.where(build_id_pushdown_filter(ids(None), "file_id")).isEmpty()


def test_oldest_and_newest_files_scan_only_two_partitions(odd, ids, rows, output):
    rows.write.partitionBy("file_id").parquet(output)
    warehouse = odd.with_tables(sheet_rows=output)
    assert (
        get_scan_metric(warehouse.near(ids(1, FILES))["sheet_rows"], "numPartitions")
        == 2
    )
    datasets = open_datasets(warehouse, odd["dataset_files"].where("file_id IN (1, 3)"))
    assert datasets.rows.count() == 2 * ROWS_PER_FILE


def test_sorted_table_scan_skips_row_groups_between_requested_ids(
    odd, ids, rows, output
):
    rows.write.parquet(output)
    pruned_warehouse = odd.with_tables(sheet_rows=output).near(ids(1, FILES))
    assert (
        get_scan_metric(pruned_warehouse["sheet_rows"], "numOutputRows")
        == 2 * ROWS_PER_FILE
    )
