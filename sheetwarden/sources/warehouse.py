"""Access to the landed input tables."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.sources.dataset_store import STORED_TABLES, DatasetStore
from sheetwarden.sources.folders import Folder
from sheetwarden.sources.pruning import build_id_pushdown_filter
from sheetwarden.sources.schemas import TABLE_SCHEMAS

# These tables have low-cardinality join keys, so broadcast them when they are small on disk.
_CONFIG_TABLES = ("dataset_specs", "service_desks")

_FILE_COUNT_THRESHOLD = 8
_SMALL_TABLE_BYTES = 256 * 1024


@dataclass(frozen=True)
class Warehouse:
    """The input tables, each stored as a file or folder at `<root>/<name>.parquet`.

    `elsewhere` overrides the source of individual tables with either a path (read as JSON Lines if
    it ends in `.json`) or a DataFrame with the same columns, such as a catalog table.

    If `store` is set, the dataset files, sheet rows and cleaning log are read from it.
    """

    spark: SparkSession
    root: str
    elsewhere: Mapping[str, str | DataFrame] = field(default_factory=dict)
    store: DatasetStore | None = None

    def __post_init__(self) -> None:
        if unknown_tables := self.elsewhere.keys() - TABLE_SCHEMAS.keys():
            raise ValueError(
                f"no such input table: {', '.join(sorted(unknown_tables))}"
            )

    def __getitem__(self, name: str) -> DataFrame:
        if name in _CONFIG_TABLES and self.stored_bytes(name) <= _SMALL_TABLE_BYTES:
            return F.broadcast(self.scan(name))
        return self.scan(name)

    def with_tables(self, **tables: str | DataFrame) -> Warehouse:
        """Return a copy of this warehouse with the given table sources overridden."""
        return replace(self, elsewhere={**self.elsewhere, **tables})

    def near(self, files_df: DataFrame) -> Warehouse:
        """Return a copy of this warehouse whose scans prune most data for files not in `files_df`.

        A store skips all unrelated blocks. A plain table skips the partitions or row groups between
        the requested file IDs, so it should be partitioned or sorted by `file_id`.
        """
        file_id_filter = build_id_pushdown_filter(files_df, "file_id")
        blocks = self.store and self.store.blocks_of(files_df)
        tables = {
            name: (
                self.store.scan(name, blocks)
                if self._is_stored(name)
                else self.scan(name)
            )
            for name in STORED_TABLES
        }
        return self.with_tables(
            **{name: df.where(file_id_filter) for name, df in tables.items()}
        )

    def scan(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        source = self._source(name)
        if isinstance(source, DataFrame):
            return source
        return self.spark.read.load(source, _infer_format(source), TABLE_SCHEMAS[name])

    def stream(self, name: str, max_files_per_batch: int = 1000) -> DataFrame:
        """Read a table's folder as a stream, discovering new files recursively."""
        source = replace(self, store=None)._source(name)
        if isinstance(source, DataFrame):
            return source
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": max_files_per_batch,
        }
        return self.spark.readStream.load(
            source, _infer_format(source), TABLE_SCHEMAS[name], **options
        )

    def stored_bytes(self, name: str) -> float:
        """Return a table's size in bytes if it is stored in a few files, otherwise infinity."""
        source = self._source(name)
        return (
            Folder(self.spark, source).size(_FILE_COUNT_THRESHOLD)
            if isinstance(source, str)
            else math.inf
        )

    def _is_stored(self, name: str) -> bool:
        return (
            self.store is not None
            and name in STORED_TABLES
            and name not in self.elsewhere
        )

    def _source(self, name: str) -> str | DataFrame:
        if self._is_stored(name):
            return self.store.scan(name)
        return self.elsewhere.get(name, f"{self.root}/{name}.parquet")


def _infer_format(path: str) -> str:
    return "json" if path.rstrip("/").endswith(".json") else "parquet"
