"""Test helper that feeds a streaming job one input file at a time."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq

from sheetwarden import Warehouse
from sheetwarden.streaming.runner import await_all
from tests.odd_tables import make_arrow_table


class LandingZone:
    """An input table's landing folder, consumed by the streaming job that `start(df)` launches."""

    def __init__(self, spark, folder, table, start):
        self.warehouse = Warehouse(spark, str(folder))
        self.table = table
        self.start = start
        self.folder = Path(folder, f"{table}.parquet")
        self.folder.mkdir()

    def land(self, rows):
        """Write the rows to a new Parquet file and run the job on all pending input."""
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )
        self.resume()

    def resume(self):
        await_all(self.start(self.warehouse.stream(self.table)))
