"""Convert workbooks to and from rows. Files are processed in parallel but are not splittable."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from xml.etree.ElementTree import ParseError
from xml.parsers.expat import errors

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sheetwarden.sources.files import save_file
from sheetwarden.sources.xlsx import Cells, SharedStrings, read_sheets, write_sheets

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "ok"
UNREADABLE = "unreadable"
POSTPONED = "postponed"
ROW, STRING, CLOSING = "row", "string", "closing"

_PART_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("part_no", pa.int64()),
        ("kind", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("string_nos", pa.list_(pa.int64())),
        ("status", pa.string()),
        ("reason", pa.string()),
    ]
)
_ROWS_PER_BATCH = 5_000
_CELLS_PER_BATCH = 200_000
_MAX_SHARED_STRING_BYTES = 64 * 1024 * 1024
_PARSER_OOM_CODE = errors.codes[errors.XML_ERROR_NO_MEMORY]


def decode_workbooks(
    files: DataFrame, string_bytes: int = _MAX_SHARED_STRING_BYTES
) -> DataFrame:
    """Decode each non-null `workbook` into parts, emitted incrementally and numbered by `part_no`.

    Besides the raw file, a task buffers one batch of parts and up to `string_bytes` of shared
    strings, regardless of workbook size. `operators.workbooks.assemble_rows` assembles the parts,
    whose `kind` is one of:

    * `ROW`: a spreadsheet row. If any cells reference shared strings that were not cached, their
      indices are stored at the corresponding positions in `string_nos`.
    * `STRING`: an uncached shared string, stored as a single cell with its index in `row_no`.
    * `CLOSING`: a file's last part, which commits the others if its `status` is `OK`. Otherwise the
      status is `UNREADABLE` or `POSTPONED` (out of memory), and `reason` contains the error.
    """
    workbooks_df = files.select("file_id", "workbook").dropna(subset="workbook")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(*batch.columns, strict=True):
                yield from _decode_workbook(file_id.as_py(), content, string_bytes)

    return workbooks_df.mapInArrow(decode_batches, from_arrow_schema(_PART_SCHEMA))


def _decode_workbook(
    file_id: int, content: pa.Scalar, string_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of parts. The last is buffered until EOF, so small corrupt files emit no rows."""
    status = OK
    reason = None
    emitted_count = 0
    buffer = []
    cell_count = 0
    try:
        for part in _iter_parts(content.as_py(), SharedStrings(string_bytes)):
            buffer.append((file_id, emitted_count + len(buffer), *part, OK, None))
            cell_count += len(part[-2])
            if len(buffer) >= _ROWS_PER_BATCH or cell_count >= _CELLS_PER_BATCH:
                yield _to_record_batch(buffer)
                emitted_count, buffer, cell_count = emitted_count + len(buffer), [], 0
        if buffer:
            yield _to_record_batch(buffer)
            emitted_count += len(buffer)
    except Exception as error:
        # Corrupt files can raise many different zip, zlib, XML and lookup errors.
        buffer.clear()
        status = POSTPONED if _is_out_of_memory(error) else UNREADABLE
        reason = f"{type(error).__name__}: {error}"
    yield _to_record_batch(
        [(file_id, emitted_count, CLOSING, 0, "", 0, [], None, status, reason)]
    )


def _is_out_of_memory(error: Exception) -> bool:
    is_parser_oom = isinstance(error, ParseError) and error.code == _PARSER_OOM_CODE
    return is_parser_oom or isinstance(error, MemoryError)


def _to_record_batch(parts: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*parts, strict=True)), schema=_PART_SCHEMA)


def _iter_parts(content: bytes, shared_strings: SharedStrings) -> Iterator[tuple]:
    all_strings_cached = True
    for string_no, text in shared_strings.take(content):
        all_strings_cached = False
        yield STRING, 0, "", string_no, [text], None
    for sheet_no, (sheet_name, rows) in enumerate(
        read_sheets(content, shared_strings), 1
    ):
        for row_no, cells in rows:
            string_nos = None
            if not all_strings_cached and int in map(type, cells):
                string_nos = [cell if isinstance(cell, int) else None for cell in cells]
                cells = [None if isinstance(cell, int) else cell for cell in cells]
            yield ROW, sheet_no, sheet_name, row_no, cells, string_nos


def save_workbook(path: Column | str, sheets: Column | str) -> Column:
    """Write an array of `(sheet_name, table)` to `path` as an .xlsx file and return its size.

    A table is an array of `(name, cells)` columns. The names form a header row unless any is null.
    """
    return save_file(path, sheets, _encode_workbook)


def _encode_workbook(sheets: pa.ListScalar) -> bytes:
    return write_sheets(
        [
            (sheet["sheet_name"].as_py(), _iter_table_rows(sheet["table"]))
            for sheet in sheets
        ]
    )


def _iter_table_rows(table: pa.ListScalar) -> Iterator[Cells]:
    """Yield rows, converting from Arrow in chunks because Python objects use far more memory."""
    column_names = table.values.field("name").to_pylist()
    if None not in column_names:
        yield column_names
    columns = [cells.values for cells in table.values.field("cells")]
    for start in range(0, max(map(len, columns), default=0), _ROWS_PER_BATCH):
        column_chunks = (
            column.slice(start, _ROWS_PER_BATCH).to_pylist() for column in columns
        )
        yield from zip(*column_chunks, strict=True)
