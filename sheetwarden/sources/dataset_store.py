"""Storage for dataset files, their rows and their cleaning logs, partitioned by file id range.

Each table is partitioned into blocks of consecutive file ids and sorted by file within each block.
Partition pruning means a query for a few files lists and reads only their blocks, however far apart
the ids are. Workbooks are stored as rows, so each is decoded once and scans never read its bytes.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.sources.partitioned import PartitionedTables, get_partition_names

BLOCK_COLUMN = "file_block"
# Input tables that can be read from the store instead of the source data.
STORED_TABLES = ("dataset_files", "sheet_rows", "cleaning_log")

# Block numbers wrap around, which caps a table's partition count and any list of its partitions.
_MAX_BLOCKS = 1 << 16
# Each block is a directory to list, write and commit, so keep the count low until blocks are large.
_LEAST_FILES_PER_BLOCK = 256
_FEW_BLOCKS = 64
_SIZEABLE_ROWS = 250_000


class DatasetStore:
    """Partitioned tables under `path`, populated by `plans.landing.load_into_store`.

    * `dataset_files`, `sheet_rows` and `cleaning_log`: deduplicated input tables. Each file also
      has a `status` and, if its workbook was unreadable, a `reason`. The `workbook` bytes are
      retained only until they are decoded.
    * `stray_rows` and `stray_entries`: quarantined rows and log entries whose file has not been
      loaded yet.

    `files_per_block` is fixed at the first load. If omitted, it is derived from that load's data.
    """

    def __init__(
        self, spark: SparkSession, path: str, files_per_block: int | None = None
    ) -> None:
        self.tables = PartitionedTables(spark, path, "store")
        self._is_fitted = files_per_block is None
        self._first_files_per_block = files_per_block or _LEAST_FILES_PER_BLOCK

    def fit_blocks(self, files: DataFrame, rows: DataFrame) -> None:
        """Double an empty store's block size until `files` fit within the target block count.

        The target grows with the number of `rows`. An explicit `files_per_block` is left unchanged.
        """
        if not self._is_fitted or "files_per_block" in self.tables.notes():
            return
        blocks = {int(block) for block in self.blocks_of(files) if block}
        target_block_count = max(_FEW_BLOCKS, rows.count() // _SIZEABLE_ROWS)
        while len(blocks) > target_block_count:
            blocks = {block // 2 for block in blocks}
            self._first_files_per_block *= 2

    def files_per_block(self) -> int:
        """Return the number of consecutive file ids per block."""
        return self.tables.notes().get("files_per_block", self._first_files_per_block)

    def block(self) -> Column:
        """Return the partition expression that maps `file_id` to its block."""
        return F.pmod(
            F.expr(f"file_id div {self.files_per_block():d}"), F.lit(_MAX_BLOCKS)
        )

    def blocks_of(self, files: DataFrame) -> set[str]:
        """Return the blocks that contain the given files."""
        return get_partition_names(files, self.block())

    def scan(self, name: str, blocks: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given blocks."""
        return self.tables.read(name, blocks).drop(BLOCK_COLUMN)

    def of_files(self, name: str, files: DataFrame) -> DataFrame:
        """Return a table's rows for each `file_id` in `files`, scanning only their blocks."""
        return self.scan(name, self.blocks_of(files)).join(
            files, "file_id", "left_semi"
        )
