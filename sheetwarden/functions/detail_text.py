"""Extract the `details` of validator findings as text, preserving the original values.

This runs in Python because Spark's JSON parsers reformat numbers (`1.50` becomes `1.5`,
`12345678.9` becomes `1.23456789E7`), and a report must quote the offending value unchanged.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TABLE_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("cells", pa.list_(pa.string()))])
)
# Spark accepts JSON nested up to 1000 levels deep, and each level uses a few stack frames here.
_RECURSION_LIMIT = 4000
# Limit the chunk size: parsed details use tens of times more memory than their JSON text.
_CHARS_PER_CHUNK = 256 * 1024


def detail_json(response: Column) -> Column:
    """Map each top-level list of a JSON object to the compact JSON of every item's details."""

    def render(payload: dict) -> Iterator[tuple[bytes, list]]:
        for name, items in payload.items():
            yield _encode_cell(name), [
                None if details is None else _encode_cell(details)
                for details in _iter_details(items)
            ]

    return _render_details_by_list(response, render, pa.string())


def detail_tables(
    response: Column, lists: Sequence[Sequence[str]], max_rows: int | None = None
) -> Column:
    """Map selected top-level lists of a JSON object to the detail table of each of their items.

    Each entry of `lists` holds the aliases of one list; the first alias present is used.
    `max_rows` is a total limit across the lists, applied in order; excess rows are not rendered.

    A table is an array of `(name, cells)` columns. Details that contain no list produce no table.
    If the fields differ in length, the table is a single `details` cell with all of them as
    compact JSON.
    """

    def render(payload: dict) -> Iterator[tuple[bytes, list]]:
        remaining_rows = sys.maxsize if max_rows is None else max_rows
        for aliases in lists:
            name = next((alias for alias in aliases if alias in payload), aliases[0])
            tables = []
            for details in _iter_details(payload.get(name)):
                table = (
                    _details_to_table(details, remaining_rows)
                    if details and remaining_rows
                    else None
                )
                remaining_rows -= len(table[0][1]) if table else 0
                tables.append(table)
            yield _encode_cell(name), tables

    return _render_details_by_list(response, render, _TABLE_TYPE)


def _render_details_by_list(
    response: Column, render: Callable[[dict], Iterator], element_type: pa.DataType
) -> Column:
    return_type = pa.map_(pa.string(), pa.list_(element_type))

    def parse_response(text: str) -> list[tuple[bytes, list]]:
        # Keep numbers as raw bytes to preserve their formatting and distinguish them from strings.
        return list(
            render(json.loads(text, parse_int=str.encode, parse_float=str.encode))
        )

    def read_details(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), _RECURSION_LIMIT))
        for responses in batches:
            for chunk in _chunk_responses(responses):
                yield pa.array(
                    [text and parse_response(text) for text in chunk], return_type
                )

    return F.arrow_udf(read_details, from_arrow_type(return_type))(response)


def _chunk_responses(responses: pa.Array) -> Iterator[list[str | None]]:
    """Split a batch into ordered chunks, ending each one once it reaches `_CHARS_PER_CHUNK`."""
    chunk, char_count = [], 0
    for response in responses:
        if char_count >= _CHARS_PER_CHUNK:
            yield chunk
            chunk, char_count = [], 0
        chunk.append(response.as_py())
        char_count += len(chunk[-1] or "")
    yield chunk


def _iter_details(items: Any) -> Iterator[dict | None]:
    for item in items if isinstance(items, list) else []:
        details = item.get("details") if isinstance(item, dict) else None
        yield details if isinstance(details, dict) else None


def _details_to_table(
    details: dict, max_rows: int
) -> list[tuple[bytes, list[bytes]]] | None:
    if not any(isinstance(value, list) for value in details.values()):
        return None
    columns = {
        name: value if isinstance(value, list) else ["None" if value is None else value]
        for name, value in details.items()
    }
    if len({len(items) for items in columns.values()}) > 1:
        return [(b"details", [_encode_cell(details)])]
    return [
        (_encode_cell(name), list(map(_encode_cell, items[:max_rows])))
        for name, items in columns.items()
    ]


def _encode_cell(value: Any) -> bytes:
    if isinstance(value, bytes):
        return value
    if value is None:
        return b""
    text = str(value) if isinstance(value, (str, bool)) else _to_json(value)
    return text.encode(errors="replace")


def _to_json(value: Any) -> str:
    if isinstance(value, bytes):
        return value.decode()
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_to_json(k)}:{_to_json(v)}" for k, v in value.items())
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)
