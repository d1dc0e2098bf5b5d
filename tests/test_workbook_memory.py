"""Tests for memory usage when encoding a workbook."""

import io
import subprocess
import sys
import zipfile
from pathlib import Path

import pyarrow as pa

from sheetwarden.sources import workbooks
from sheetwarden.sources.xlsx import write_sheets

# Run in a subprocess because tracemalloc counts allocations from all threads.
TRACEMALLOC_SCRIPT = """
import tracemalloc
from sheetwarden.sources.xlsx import write_sheets
tracemalloc.start()
write_sheets([("tab", ([str(no), "€"] for no in range(12_000)))])
print(tracemalloc.get_traced_memory()[1])
"""


def test_large_sheet_is_fully_written_without_extra_memory_copy():
    numbers = list(map(str, range(12_000)))
    table = [
        {"name": None, "cells": numbers},
        {"name": None, "cells": ["€"] * len(numbers)},
    ]
    content = write_sheets([("tab", ([number, "€"] for number in numbers))])
    sheet_bytes = (
        zipfile.ZipFile(io.BytesIO(content))
        .getinfo("xl/worksheets/sheet1.xml")
        .file_size
    )
    peak_bytes = subprocess.check_output(
        [sys.executable, "-c", TRACEMALLOC_SCRIPT], cwd=Path(__file__).parents[1]
    )
    assert int(peak_bytes) < 2 * sheet_bytes
    assert (
        workbooks._encode_workbook(pa.scalar([{"sheet_name": "tab", "table": table}]))
        == content
    )
