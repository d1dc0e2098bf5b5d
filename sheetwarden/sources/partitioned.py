"""Parquet tables updated in place using Spark's dynamic partition overwrite.

A change rewrites only the affected partitions. A table's folder therefore contains only live rows,
regardless of how often it has changed, and any Parquet reader can read it. A partition whose rows
are all deleted keeps a single zero-row file.

The overwrite is not atomic, and a crash partway through can lose a partition. Each change is
therefore staged and recorded in a write-ahead log first. Until it is applied, readers using this
module get the affected partitions from staging, and the next writer starts by replaying it. A
staging folder is deleted only by the run that created it. Folders orphaned by killed runs remain
on disk and are reported by `leftovers` and in a warning.
"""

from __future__ import annotations

import functools
import json
import logging
from collections.abc import Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetwarden.functions.columns import as_column, quoted
from sheetwarden.sources.folders import Folder, ManagedFolder
from sheetwarden.sources.sinks import run_concurrently

# The state is written to the two files sequentially, so a crash leaves at least one intact.
_NOTED, _APPLIED = "noted.json", "applied.json"
_EMPTY_STATE = {"version": 0, "tables": {}, "notes": {}, "staged": {}, "stage": None}
_STAGING_PREFIX = "change-"

_log = logging.getLogger(__name__)
# Staging folders for changes that this run has not yet applied, keyed by folder name.
_owned_staging_folders: dict[str, ManagedFolder] = {}


class PartitionRewrite(NamedTuple):
    """The full replacement `rows` for some `partitions` of a table.

    `by` is the partition column, which must be a number or date. `partitions` uses the format of
    `get_partition_names` and must cover every partition in `rows`. It can be omitted on a table's
    first write. Files are sorted by `order` to enable data skipping.
    """

    rows: DataFrame
    by: str
    partitions: Collection[str] = ()
    order: Sequence[str] = ()


def get_partition_names(df: DataFrame, by: Column | str) -> set[str]:
    """Return the distinct values of the partition column `by` as strings."""
    return {
        name for (name,) in df.select(as_column(by).cast("string")).distinct().collect()
    }


class PartitionedTables:
    """Tables under `root` that are updated together atomically. Supports one writer at a time.

    Metadata is stored in the `_<group>` folder. A DataFrame opened before a change cannot be
    evaluated after it. Folders containing data not written by this class are never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, group: str) -> None:
        self._spark = spark
        self._root = root
        self._books = f"{root}/_{group}"

    def names(self) -> list[str]:
        """Return the names of the tables that have been written."""
        return list(self._record()["tables"])

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata committed with previous changes."""
        return self._record()["notes"]

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, or only the given `partitions` without listing the others.

        If the table has never been written, return an empty DataFrame with the schema of `like`.
        """
        state = self._record()
        if name not in state["tables"]:
            if like is None:
                raise FileNotFoundError(
                    f"no table {name} has been written under {self._root}"
                )
            return like.limit(0)
        table, staging_table = self._folders(name, state)
        if not (staged := set(state["staged"].get(name, ()))):
            return table.scan(partitions)
        requested = table.listed() | staged if partitions is None else set(partitions)
        return table.scan(requested - staged).union(
            staging_table.scan(requested & staged)
        )

    def stored_bytes(self, partitions: Collection[str] | None = None) -> int:
        """Return the total on-disk size of all tables, optionally limited to `partitions`."""
        folders = []
        for name, layout in self._record()["tables"].items():
            suffixes = (
                [""]
                if partitions is None
                else [f"/{layout['by']}={value}" for value in partitions]
            )
            folders += [
                Folder(self._spark, f"{self._root}/{name}{suffix}")
                for suffix in suffixes
            ]
        return sum(folder.total_bytes() for folder in folders)

    def leftovers(self) -> list[str]:
        """List staging folders orphaned by killed runs. Safe to delete while no job is writing."""
        state = self._record()
        pending_name = state["stage"] if state["unapplied"] else None
        staging_paths = Folder(self._spark, self._books).glob(f"{_STAGING_PREFIX}*")
        return [
            path for path in staging_paths if path.rpartition("/")[2] != pending_name
        ]

    def rewrite(self, changes: Mapping[str, PartitionRewrite], **notes: Any) -> None:
        """Commit `changes`, which may be derived from these tables, with `notes` as metadata."""
        self.recover()
        previous_state = self._record()
        new_tables = changes.keys() - previous_state["tables"].keys()
        staged_tables = {
            name for name, change in changes.items() if change.partitions
        } - new_tables
        if (
            not (new_tables or staged_tables)
            and notes.items() <= previous_state["notes"].items()
        ):
            return
        for name in new_tables:
            self._claim(name)
        if orphaned_paths := self.leftovers():
            _log.warning(
                "interrupted runs left copies of rows, which can go: %s", orphaned_paths
            )
        staging_folder = ManagedFolder(self._spark, self._books, _STAGING_PREFIX)
        layouts = {
            name: {
                "schema": change.rows.schema.jsonValue(),
                "by": change.by,
                "order": list(change.order),
            }
            for name, change in changes.items()
            if name in new_tables | staged_tables
        }
        state = {
            "version": previous_state["version"] + 1,
            "tables": previous_state["tables"] | layouts,
            "notes": previous_state["notes"] | notes,
            "staged": {
                name: sorted(changes[name].partitions) for name in staged_tables
            },
            "stage": staging_folder.name,
        }

        def write_table(name: str) -> None:
            # A new table is invisible to readers until the change is logged, so it skips staging.
            table, staging_table = self._folders(name, state)
            target = table if name in new_tables else staging_table
            target.overwrite_with_nothing(target.listed())
            target.overwrite(changes[name].rows.hint("rebalance", changes[name].by))
            if name in staged_tables and (
                undeclared := staging_table.listed() - set(changes[name].partitions)
            ):
                raise ValueError(
                    f"rows for {name} lie in unnamed partitions: {sorted(undeclared)}"
                )

        try:
            run_concurrently(
                self._spark, *(functools.partial(write_table, name) for name in layouts)
            )
        except BaseException:
            staging_folder.remove()
            raise
        _owned_staging_folders[staging_folder.name] = staging_folder
        Folder(self._spark, self._books).write_text(_NOTED, json.dumps(state))
        self._apply(state)
        _owned_staging_folders.pop(staging_folder.name).remove()

    def recover(self) -> None:
        """Replay an interrupted change. Writers must call this before reading any table."""
        state = self._record()
        if state.pop("unapplied"):
            self._apply(state)
        if staging_folder := _owned_staging_folders.pop(state["stage"], None):
            staging_folder.remove()

    def _record(self) -> dict[str, Any]:
        """Load the latest logged state. `staged` is populated only if the change is unapplied."""
        metadata_folder = Folder(self._spark, self._books)
        logged, applied = (
            _parse_state(metadata_folder.read_text(name)) for name in (_NOTED, _APPLIED)
        )
        if logged["version"] > applied["version"]:
            return logged | {"unapplied": True}
        return applied | {"unapplied": False, "staged": {}}

    def _apply(self, state: dict[str, Any]) -> None:
        def apply_staged_partitions(name: str) -> None:
            table, staging_table = self._folders(name, state)
            if non_empty_partitions := staging_table.listed():
                table.overwrite(staging_table.scan(non_empty_partitions))
            table.overwrite_with_nothing(
                table.existing(set(state["staged"][name]) - non_empty_partitions)
            )

        run_concurrently(
            self._spark,
            *(
                functools.partial(apply_staged_partitions, name)
                for name in state["staged"]
            ),
        )
        Folder(self._spark, self._books).write_text(_APPLIED, json.dumps(state))
        # Clear `staged` so deleted staging data is never read, even if the applied file is lost.
        Folder(self._spark, self._books).write_text(
            _NOTED, json.dumps(state | {"staged": {}})
        )

    def _claim(self, name: str) -> None:
        path = f"{self._root}/{name}"
        metadata_folder = Folder(self._spark, self._books)
        owner_marker = f"{name}.own"
        if not metadata_folder.holds(owner_marker):
            if Folder(self._spark, path).has_data():
                raise FileExistsError(
                    f"{path} holds other data; give this job a folder of its own"
                )
            metadata_folder.write_text(owner_marker, "")
        Folder(self._spark, path).create()

    def _folders(self, name: str, state: dict[str, Any]) -> list[_PartitionedFolder]:
        """Return a table's data folder and its staging folder for the change in `state`."""
        paths = f"{self._root}/{name}", f"{self._books}/{state['stage']}/{name}"
        return [
            _PartitionedFolder(self._spark, path, **state["tables"][name])
            for path in paths
        ]


class _PartitionedFolder:
    """A folder of Hive-style partitions named `<by>=<name>`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: dict,
        by: str,
        order: Sequence[str],
    ) -> None:
        self._spark = spark
        self._path = path
        self._by = by
        self._order = order
        self._folder = Folder(spark, path)
        self._schema = StructType.fromJson(schema)

    def listed(self) -> set[str]:
        return {
            folder.rpartition("=")[2] for folder in self._folder.glob(f"{self._by}=*")
        }

    def existing(self, partitions: Collection[str]) -> list[str]:
        return [
            name
            for name in sorted(partitions)
            if self._folder.holds(f"{self._by}={name}")
        ]

    def scan(self, partitions: Collection[str] | None) -> DataFrame:
        paths = [self._path]
        if partitions is not None:
            paths = [
                f"{self._path}/{self._by}={name}" for name in self.existing(partitions)
            ]
        if not paths:
            return self._no_rows()
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*map(quoted, self._schema.names))

    def overwrite(self, df: DataFrame) -> None:
        writer = df.sortWithinPartitions(self._by, *self._order).write.partitionBy(
            self._by
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, mode="overwrite"
        )

    def overwrite_with_nothing(self, partitions: Collection[str]) -> None:
        """Truncate each partition by path, since dynamic overwrite skips those with no new rows."""
        run_concurrently(
            self._spark, *(functools.partial(self._empty, name) for name in partitions)
        )

    def _empty(self, name: str) -> None:
        writer = self._no_rows().drop(self._by).write
        writer.parquet(f"{self._path}/{self._by}={name}", mode="overwrite")

    def _no_rows(self) -> DataFrame:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        )
        return self._spark.range(1, numPartitions=1).select(*null_columns).limit(0)


def _parse_state(text: str) -> dict[str, Any]:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return _EMPTY_STATE
