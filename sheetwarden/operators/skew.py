"""Skew-tolerant joins and running aggregates that stay parallel on hot keys.

One ticket, file or replica can account for a third of a table, so operators use these helpers
to avoid processing all rows of such a key in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sheetwarden.sources.workspace import materialize


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    computed: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a `lookup_df` with few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime and otherwise
    splits skewed partitions of `df`. It only splits a join whose sides both come directly from a
    shuffle and whose output partitioning no later step relies on. Packing the join key into a
    struct ensures both.

    Null keys match each other. `computed` provides expressions for key columns missing from `df`.
    """
    computed = computed or {}
    keyed_lookup_df = lookup_df.withColumn("_key", F.struct(*key)).drop(*key)
    join_key = F.struct(
        *(computed[name].alias(name) if name in computed else name for name in key)
    )
    return df.join(keyed_lookup_df, join_key == F.col("_key"), how).drop("_key")


def lookup_join_nullable_key(
    df: DataFrame, lookup_df: DataFrame, key: str, key_expr: Column, salt_by: str
) -> DataFrame:
    """Left `lookup_join` on a mostly null `key_expr`, to a table whose `key` is never null.

    Null would be the most skewed key. Since it matches nothing, those rows can safely be salted.
    """
    zero_salt = F.lit(0).cast("bigint")
    salt = F.when(key_expr.isNull(), F.xxhash64(salt_by)).otherwise(zero_salt)
    computed = {key: key_expr, "_salt": salt}
    return lookup_join(
        df, lookup_df.withColumn("_salt", zero_salt), list(computed), computed=computed
    )


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key, for rows whose size does not reflect their processing cost.

    AQE would otherwise coalesce small partitions, even when each row represents a whole file.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), key
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return each key's latest row by the unique `order`, plus `extra_aggs` over all its rows.

    Partial aggregation reduces every key to one row per task before the shuffle.
    """
    sort_key = F.struct(*order)
    latest_aggs = {
        name: F.max_by(name, sort_key) for name in df.columns if name not in key
    }
    return df.groupBy(*key).agg(*_alias_columns({**latest_aggs, **extra_aggs}))


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the strictly preceding rows of each key, sorted by `order`.

    `totals` are summed, giving 0 on a key's first row. `latest` are the most recent non-null
    values. Row numbers, lags, running sums and as-of joins are all special cases.

    A plain window would sort a whole key in one task. Instead, the rows are range-partitioned by
    key and order into evenly sized slices, and the window runs within each slice. For a key that
    spans several slices, the aggregates of its earlier slices are then carried over.
    """
    totals, latest = totals or {}, latest or {}
    # Range boundaries are sampled, so materialize the slices to keep both uses consistent.
    sliced_df = materialize(
        df.repartitionByRange(*key, *order).withColumn("_slice", F.spark_partition_id())
    )
    slice_window = _preceding_rows_window(["_slice", *key], order)
    windowed_df = sliced_df.withColumns(
        {name: F.sum(value).over(slice_window) for name, value in totals.items()}
        | {
            name: F.last(value, True).over(slice_window)
            for name, value in latest.items()
        }
    )
    # Only a slice's first key can start in an earlier slice, so this has at most one row per slice.
    carryover_df = F.broadcast(
        _compute_slice_carryover(sliced_df, key, order, totals, latest)
    )
    carryover, zero = F.col("_carry"), F.lit(0)
    return (
        lookup_join(windowed_df, carryover_df, ["_slice", *key])
        .withColumns(
            {
                name: F.coalesce(name, zero) + F.coalesce(carryover[name], zero)
                for name in totals
            }
            | {name: F.coalesce(name, carryover[name]) for name in latest}
        )
        .drop("_slice", "_carry")
    )


def flag_first_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str], limit: int, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true on the first `limit` rows of each key. Only larger groups are sorted."""
    large_keys_df = df.groupBy(*key).count().where(F.col("count") > limit).select(*key)
    if limit == 0 or large_keys_df.isEmpty():
        return df.withColumn(flag_col, F.lit(limit > 0))
    small_groups_df = lookup_join(df, large_keys_df, key, "left_anti").withColumn(
        flag_col, F.lit(True)
    )
    ranked_df = with_running_aggregates(
        lookup_join(df, large_keys_df, key, "left_semi"),
        key,
        order,
        {flag_col: F.lit(1)},
    )
    return small_groups_df.unionByName(
        ranked_df.withColumn(flag_col, F.col(flag_col) < limit)
    )


def _compute_slice_carryover(
    sliced_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    sort_key = F.struct(*order)
    slice_aggs_df = sliced_df.groupBy("_slice", *key).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            F.max_by(v, F.when(v.isNotNull(), sort_key)).alias(name)
            for name, v in latest.items()
        ),
    )
    prior_slices_window = _preceding_rows_window(key, ["_slice"])
    carryover = F.struct(
        *(F.sum(name).over(prior_slices_window).alias(name) for name in totals),
        *(F.last(name, True).over(prior_slices_window).alias(name) for name in latest),
    )
    has_prior_slice = F.count("*").over(prior_slices_window) > 0
    carryover_df = slice_aggs_df.select(
        "_slice", *key, F.when(has_prior_slice, carryover).alias("_carry")
    )
    return carryover_df.dropna(subset="_carry")


def _preceding_rows_window(key: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
