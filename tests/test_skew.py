"""Tests for correctness and partition balance when a hot key holds at least a third of the rows."""

import random

import pytest
from pyspark.sql import functions as F

from sheetwarden import Warehouse
from sheetwarden.analytics.components import find_component_roots
from sheetwarden.analytics.service import sessionize_bursts, bucket_requests_by_period
from sheetwarden.operators.checks import repeated_keys
from sheetwarden.operators.datasets import Datasets, lookup_by_block
from sheetwarden.operators.skew import (
    flag_first_rows,
    lookup_join,
    lookup_join_nullable_key,
    get_latest_per_key,
    with_running_aggregates,
)
from tests import odd_tables
from tests.brute_force.common import group_by
from tests.comparing import (
    QUERIES,
    assert_same_rows,
    compute_expected_rows,
    to_comparable_rows,
    collect_rows,
)


def make_skewed_rows(num_rows=600):
    """Return skewed `(key, place, amount, note)` rows. Notes are sparse, so some slices have none."""
    rng = random.Random(7)
    keys = ["hot"] * 6 + [None, "a", "b", "z"]
    return [
        (
            rng.choice(keys),
            position,
            rng.choice([None, -1, 2]),
            None if position % 170 else f"n{position}",
        )
        for position in rng.sample(range(num_rows), num_rows)
    ]


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("key", [["key"], []])
def test_running_aggregates_span_slice_boundaries(cluster_like, key):
    rows = make_skewed_rows()
    df = cluster_like.createDataFrame(
        rows, "key string, place int, amount int, note string"
    )
    actual = with_running_aggregates(
        df,
        key,
        ["place"],
        {"rank": F.lit(1), "sum": F.col("amount")},
        {"last": F.col("note")},
    )
    expected = []
    for group in group_by(
        sorted(rows, key=lambda r: r[1]), lambda r: r[0] if key else 0
    ).values():
        for rank, row in enumerate(group):
            notes = [None, *(r[3] for r in group[:rank] if r[3])]
            expected.append(
                (*row, rank, sum(r[2] or 0 for r in group[:rank]), notes[-1])
            )
    assert_same_rows(collect_rows(actual), expected)


@pytest.mark.parametrize("limit", [0, 100, 1000])
def test_flags_first_rows_per_key_without_dropping_rows(cluster_like, limit):
    rows = [row[:2] for row in make_skewed_rows()]
    df = cluster_like.createDataFrame(rows, "key string, place int")
    groups = group_by(sorted(rows, key=lambda row: row[1]), lambda row: row[0]).values()
    expected = [
        (*row, rank < limit) for group in groups for rank, row in enumerate(group)
    ]
    assert_same_rows(
        collect_rows(flag_first_rows(df, ["key"], ["place"], limit, "first")), expected
    )


def test_lookup_against_an_aggregate_uses_skew_join(cluster_like):
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id")).alias("key")
    df = cluster_like.range(0, 40_000, numPartitions=8).select("id", key)
    lookup_df = get_latest_per_key(
        df.withColumnRenamed("id", "last"), ["key"], ["last"]
    )
    # A downstream groupBy on the join key must not stop AQE from splitting the skewed partition.
    aggregated_df = (
        lookup_join(df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max(F.col("last") - F.col("id")))
    )
    assert dict(aggregated_df.collect())[0] == 39_999
    assert "skew=true" in aggregated_df._jdf.queryExecution().executedPlan().toString()


def test_rows_with_null_join_keys_are_salted_and_preserved(cluster_like):
    df = cluster_like.range(4000)
    lookup_df = cluster_like.range(0, 4000, 2).selectExpr("id as key", "-id as found")
    joined_df = lookup_join_nullable_key(
        df, lookup_df, "key", F.when(F.col("id") < 100, F.col("id")), salt_by="id"
    )
    expected = [(n, -n if n in range(0, 100, 2) else None) for n in range(4000)]
    assert_same_rows(collect_rows(joined_df), expected)
    assert get_max_partition_fraction(joined_df) < 0.3


def test_large_sheet_with_a_hot_key_has_balanced_partitions(
    cluster_like, odd, tmp_path
):
    keys = ["n/a" if row_no % 3 == 0 else f"k{row_no}" for row_no in range(60_000)]
    rows = odd_tables.sheet_rows(
        {1: {"clean_data": [["uuid"], *([key] for key in keys)]}}
    )
    folder = odd_tables.write_tables(tmp_path, sheet_rows=rows)
    datasets = Datasets.open(
        Warehouse(
            cluster_like, odd.root, {"sheet_rows": f"{folder}/sheet_rows.parquet"}
        )
    )
    assert get_max_partition_fraction(datasets.data_rows(datasets.matching())) < 0.3
    joined_df = lookup_by_block(datasets.rows, datasets.sheets, "inner")
    assert (
        joined_df.count() == len(rows) and get_max_partition_fraction(joined_df) < 0.3
    )
    duplicates = (
        repeated_keys(datasets)
        .groupBy("key_value", "occurrences", "first_row_no")
        .count()
    )
    assert collect_rows(duplicates) == [("n/a", 20_000, 2, 20_000)]


def test_bursts_for_a_hot_key_span_slice_boundaries(cluster_like):
    # Requests are exactly five minutes apart, with one extra second after every 700th request.
    requests = cluster_like.range(2101).selectExpr(
        "'hot' as issue_key",
        "timestamp_seconds(300 * id + id div 700) as received_at",
        "id % 2 = 0 as force_revalidation",
    )
    bursts = sessionize_bursts(bucket_requests_by_period(requests))
    actual = collect_rows(
        bursts.select(F.unix_seconds("started_at"), "requests", "forced")
    )
    assert_same_rows(actual, [(210_001 * burst, 700, 350) for burst in range(3)])


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, leaf) for leaf in range(1000, 1400)),
    ]
    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "node bigint, parent bigint"
    )
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in [*range(1001, 1400), 2000]]
    assert_same_rows(collect_rows(find_component_roots(edges_df)), expected)


@pytest.mark.parametrize(
    "query",
    [
        "guard_replay",
        "job_traces",
        "queue_backlog",
        "request_turnaround",
        "time_to_pass",
    ],
)
def test_order_dependent_queries_are_correct_across_many_slices(
    cluster_like, odd, query
):
    result = QUERIES[query](cluster_like, odd.root).toArrow()
    assert_same_rows(
        to_comparable_rows(query, result), compute_expected_rows(query, odd.root)
    )
