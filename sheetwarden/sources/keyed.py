"""Tables that support upserts by key. Replaced rows are physically deleted.

Keys are hashed into buckets, each stored as a `key_bucket=<number>` partition, and an upsert
rewrites only the affected buckets. Disk usage and file count therefore scale with the live rows,
not the number of upserts. The bucket count grows with the table, so upserting one key costs about
the same at any table size.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.sources.partitioned import (
    PartitionedTables,
    PartitionRewrite,
    get_partition_names,
)
from sheetwarden.sources.workspace import materialize, scratch_scope

BUCKET_COLUMN = "key_bucket"

# Caps the number of partitions per table, and therefore the size of any partition list.
_MAX_BUCKETS = 1 << 16
# Affected buckets to sample per upsert. Full tables are measured only if the sample is oversized.
_PROBED_BUCKETS = 4


class TableFamily:
    """Tables under one root whose rows for a key are replaced together. Null keys compare equal.

    The `head` table is the parent and has one row per key, such as a run. Child tables have any
    number of rows per key, such as the run's findings. `buckets` is the initial bucket count and
    defaults to one per core. Once the average bucket size exceeds `bucket_bytes`, the next upsert
    splits every bucket. This is a full rewrite, which recurs only after the tables double in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        head: str,
        key: Sequence[str],
        buckets: int | None = None,
        bucket_bytes: int = 128 << 20,
    ) -> None:
        self._spark = spark
        self._root = root
        self._head = head
        self._key = list(key)
        self._tables = PartitionedTables(spark, root, head)
        self._first_buckets = buckets or spark.sparkContext.defaultParallelism
        self._bucket_bytes = bucket_bytes

    def exists(self) -> bool:
        """Return whether any table has been written, even an empty one."""
        return bool(self._tables.names())

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables.read(name).drop(BUCKET_COLUMN)

    def rows_for(
        self,
        keys_df: DataFrame,
        like: DataFrame | None = None,
        table: str | None = None,
    ) -> DataFrame:
        """Look up keys in `table` (the head table by default), scanning only their buckets.

        Before the first write, return an empty DataFrame with the schema of `like`.
        """
        if not self.exists():
            return self._tables.read(table or self._head, like=like)
        buckets = get_partition_names(keys_df, self._bucket(self.buckets()))
        stored_df = self._tables.read(table or self._head, buckets)
        return self._matched(stored_df, keys_df, "left_semi").drop(BUCKET_COLUMN)

    def recover(self) -> None:
        """Complete an interrupted write. Call this before reading rows that feed the next write."""
        self._tables.recover()

    def replace(self, /, **tables: DataFrame) -> None:
        """Atomically replace the rows in all tables for the keys in the incoming head rows."""
        self.recover()
        buckets, affected_buckets, output_dfs = self.buckets(), set(), dict(tables)
        with scratch_scope():
            if existing_tables := self._tables.names():
                head_df = output_dfs[self._head] = materialize(
                    output_dfs[self._head], self._spark
                )
                read_buckets = affected_buckets = get_partition_names(
                    head_df, self._bucket(buckets)
                )
                if (
                    target_count := self._buckets_needed(buckets, affected_buckets)
                ) > buckets:
                    buckets, read_buckets, affected_buckets = (
                        target_count,
                        None,
                        set(map(str, range(target_count))),
                    )
            for name in existing_tables:
                unchanged_df = self._matched(
                    self._tables.read(name, read_buckets), head_df, "left_anti"
                )
                output_dfs[name] = (
                    unchanged_df.unionByName(output_dfs[name], True)
                    if name in output_dfs
                    else unchanged_df
                )
            changes = {
                name: PartitionRewrite(
                    df.withColumn(BUCKET_COLUMN, self._bucket(buckets)),
                    BUCKET_COLUMN,
                    affected_buckets,
                )
                for name, df in output_dfs.items()
            }
            self._tables.rewrite(changes, buckets=buckets)

    def buckets(self) -> int:
        """Return the current number of hash buckets."""
        return self._tables.notes().get("buckets", self._first_buckets)

    def _buckets_needed(self, buckets: int, affected_buckets: Collection[str]) -> int:
        """Return the target bucket count from the average size; splitting cannot fix key skew."""
        sampled_buckets = sorted(affected_buckets)[:_PROBED_BUCKETS]
        if (
            self._tables.stored_bytes(sampled_buckets)
            > len(sampled_buckets) * self._bucket_bytes
        ):
            total_bytes = self._tables.stored_bytes()
            while (
                total_bytes > buckets * self._bucket_bytes
                and 2 * buckets <= _MAX_BUCKETS
            ):
                buckets *= 2
        return buckets

    def _bucket(self, buckets: int) -> Column:
        # Hash the key as JSON so that its bucket does not depend on the integer type.
        key_json = F.to_json(F.struct(*self._key), {"timeZone": "UTC"})
        return F.pmod(F.xxhash64(key_json), F.lit(buckets)).cast("int")

    def _matched(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        # Wrapping the join key in a struct makes the comparison null-safe.
        lookup_df = keys_df.select(F.struct(*self._key).alias("_wanted"))
        return df.join(lookup_df, F.struct(*self._key) == lookup_df["_wanted"], how)


class KeyedTable(TableFamily):
    """A single table at `<root>/<head>` with one row per key."""

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace one row per key. This operation is idempotent."""
        self.replace(**{self._head: df})

    def current(self) -> DataFrame:
        """Return the current contents of the table."""
        return self[self._head]
