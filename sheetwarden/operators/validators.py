"""Example external validators that demonstrate the interface and can be used to test the jobs."""

from __future__ import annotations

import io
import os
import signal
import sys
import threading
from collections.abc import Callable, Mapping
from typing import Any, BinaryIO

from pyspark import cloudpickle

from sheetwarden.operators.responses import BUCKETS, METADATA_FIELDS
from sheetwarden.sources.xlsx import read_sheets

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a workbook file and a dataset type, and returns a response as a mapping or a JSON string.
Validator = Callable[[BinaryIO, str], Mapping[str, Any] | str]


def enough_rows(
    workbook: BinaryIO, dataset_type: str, least: int = 5
) -> dict[str, Any]:
    """Check that each non-empty sheet has `least` or more non-empty rows below row 1."""
    buckets: dict[str, list] = {name: [] for name in BUCKETS}
    for name, rows in read_sheets(workbook.read()):
        non_empty_rows = {
            row_no for row_no, cells in rows if any(cell is not None for cell in cells)
        }
        if non_empty_rows:
            row_count = len(non_empty_rows - {1})
            bucket, severity = (
                ("passed", "PASSED") if row_count >= least else ("errors", "ERROR")
            )
            fields = {
                "message": f"{row_count} data rows",
                "severity": severity,
                "sheet_name": name,
            }
            buckets[bucket].append({"rule": "EnoughRows", **fields})
    return {
        "success": not buckets["errors"],
        "summary": {name: len(findings) for name, findings in buckets.items()},
        "metadata": dict.fromkeys(METADATA_FIELDS.values(), "unknown")
        | {"dataset_type": dataset_type},
        **buckets,
    }


def unreliable(workbook: BinaryIO, dataset_type: str, max_cells: int) -> dict[str, Any]:
    """Run `enough_rows` with fault injection for three failure modes of real validators.

    Hangs on an empty file, kills its own process on any other unreadable file, and raises
    `MemoryError` above `max_cells`. Only call it from a job that provides process isolation.
    """
    if not (content := workbook.read()):
        threading.Event().wait()
    try:
        rows = (cells for _, rows in read_sheets(content) for _, cells in rows)
        cell_count = sum(cell is not None for cells in rows for cell in cells)
    except Exception:
        os.kill(os.getpid(), signal.SIGKILL)
        raise
    if cell_count > max_cells:
        raise MemoryError(f"{cell_count} cells do not fit in room for {max_cells}")
    return enough_rows(io.BytesIO(content), dataset_type)
