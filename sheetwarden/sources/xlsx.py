"""Read and write the cell text of a single .xlsx file: the per-file step of the bulk workbook jobs."""

from __future__ import annotations

import io
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from string import ascii_uppercase
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser
from xml.sax.saxutils import quoteattr

from pyspark import cloudpickle

# Serialize this module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Cells = Sequence[str | None]

# Namespaces, content types and limits defined by the file format, ECMA-376.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_MAX_ROWS, _MAX_COLUMNS = 2**32 - 1, 16_384
_LETTER_VALUES = {letter: value for value, letter in enumerate(ascii_uppercase, 1)}

_CHUNK_BYTES = 32 * 1024
# Memory overhead of one dict entry and its integer key.
_ENTRY_OVERHEAD_BYTES = 80

_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# The format encodes XML-illegal characters as `_xHHHH_`, so literal text like that is escaped too.
_FORBIDDEN_CHARS_RE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)
_NEEDS_ESCAPE_RE = re.compile(rf"[&<>\r]|{_FORBIDDEN_CHARS_RE.pattern}")
_ESCAPE_SEQUENCE_RE = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


class SharedStrings(dict[int, str]):
    """A workbook's shared strings by index, cached up to `max_bytes` of memory.

    Strings beyond the limit are not cached; looking one up returns its index instead of the text.
    """

    def __init__(self, max_bytes: float = math.inf) -> None:
        self._budget, self._count = max_bytes, 0

    def take(self, content: bytes) -> Iterator[tuple[int, str]]:
        """Load a workbook's shared strings, yielding `(index, text)` for those that do not fit."""
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            part = dict(
                _read_relationships(archive, _find_workbook_part(archive)).values()
            ).get("sharedStrings")
            for item in _iter_children(archive, part, "*") if part else ():
                text = _read_rich_text(item, item.tag.removesuffix("si"))
                self._budget -= sys.getsizeof(text) + _ENTRY_OVERHEAD_BYTES
                if self._budget < 0:
                    yield self._count, text
                else:
                    self[self._count] = text
                self._count += 1

    def __missing__(self, number: int) -> int:
        if not 0 <= number < self._count:
            raise IndexError(f"no such shared string: {number}")
        return number


def read_sheets(
    content: bytes, strings: SharedStrings | None = None
) -> Iterator[tuple[str, Iterator[tuple[int, Cells]]]]:
    """Yield each sheet's name and its `(row number, cells)` pairs. Raises if the file is corrupt.

    By default all shared strings are cached in memory. If `strings` is passed, it must already have
    been loaded from this workbook with `SharedStrings.take`.
    """
    if strings is None:
        list((strings := SharedStrings()).take(content))
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _find_workbook_part(archive)
        parts = _read_relationships(archive, workbook_part)
        sections = {
            el.tag.rpartition("}")[2]: el
            for el in _iter_children(archive, workbook_part, "{*}workbook")
        }
        if "sheets" not in sections:
            raise ValueError("the archive holds no workbook")
        for sheet in sections["sheets"]:
            (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
            yield _unescape(sheet.attrib["name"]), _iter_rows(
                archive, parts[rel_id][1], strings
            )


def _find_workbook_part(archive: zipfile.ZipFile) -> str:
    return dict(_read_relationships(archive, "").values()).get(
        "officeDocument", "xl/workbook.xml"
    )


def _read_relationships(
    archive: zipfile.ZipFile, source_part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and path of each part that `source_part` references, by relationship ID."""
    folder, name = posixpath.split(source_part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in archive.namelist():
        return {}
    return {
        relationship.get("Id"): (
            relationship.get("Type").rpartition("/")[2],
            posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/"),
        )
        for relationship in _iter_children(archive, rels_path, "*")
    }


def _iter_children(
    archive: zipfile.ZipFile, part: str, xpath: str
) -> Iterator[Element]:
    """Stream the children of the element at `xpath` in a part, releasing them after use."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        parser.feed(stream.read(_CHUNK_BYTES))
        while chunk := stream.read(_CHUNK_BYTES):
            for parent in document.findall(xpath):
                yield from parent[:-1]
                del parent[:-1]
            parser.feed(chunk)
    parser.close()
    for parent in document.findall(xpath):
        yield from parent


def _iter_rows(
    archive: zipfile.ZipFile, part: str, strings: SharedStrings
) -> Iterator[tuple[int, Cells]]:
    row_no = 0
    for row in _iter_children(archive, part, "*/{*}sheetData"):
        namespace = row.tag.removesuffix("row")
        row_digits = row.get("r", row_no + 1)
        values: dict[int, str | None] = {}
        col_no = 0
        for cell in row.findall(namespace + "c"):
            col_no += 1
            if address := cell.get("r"):
                letters = address.rstrip("0123456789")
                col_no = _parse_column_number(letters)
                row_digits = address[len(letters) :]
            values[col_no] = _read_cell_text(cell, namespace, strings)
        row_no = int(row_digits)
        if not 1 <= row_no <= _MAX_ROWS:
            raise ValueError(f"no such row: {row_no}")
        yield row_no, list(map(values.get, range(1, max(values, default=0) + 1)))


def _parse_column_number(letters: str) -> int:
    col_no = 0
    for letter in letters:
        col_no = col_no * 26 + _LETTER_VALUES[letter]
    if not 1 <= col_no <= _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters!r}")
    return col_no


def _read_cell_text(
    cell: Element, namespace: str, strings: SharedStrings
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr" and (inline := cell.find(namespace + "is")) is not None:
        return _read_rich_text(inline, namespace)
    value = cell.findtext(namespace + "v")
    if cell_type == "str" and value is not None:
        return _unescape(value)
    return strings[int(value)] if cell_type == "s" and value else value or None


def _read_rich_text(item: Element, namespace: str) -> str:
    """Concatenate plain text and formatted runs, skipping phonetic hints."""
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return _unescape(text)


def _unescape(text: str) -> str:
    return (
        _ESCAPE_SEQUENCE_RE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def write_sheets(sheets: Sequence[tuple[str, Iterable[Cells]]]) -> bytes:
    """Serialize `(sheet name, rows)` pairs to a workbook of text cells. Output is deterministic."""
    paths = [f"worksheets/sheet{number}.xml" for number in range(1, len(sheets) + 1)]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(_FORBIDDEN_CHARS_RE.sub(_escape, name))} sheetId="{i}" r:id="rId{i}"/>'
        for i, (name, _) in enumerate(sheets, 1)
    )
    parts = {
        "[Content_Types].xml": _render_content_types(paths),
        "_rels/.rels": _render_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _render_relationships("worksheet", paths),
    }
    chunks_by_part = {name: [xml] for name, xml in parts.items()} | {
        f"xl/{path}": _render_worksheet(rows)
        for path, (_, rows) in zip(paths, sheets, strict=True)
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, chunks in chunks_by_part.items():
            content = bytearray(b'<?xml version="1.0" encoding="UTF-8"?>')
            for chunk in chunks:
                content += chunk.encode()
            archive.writestr(
                zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED, compresslevel=1
            )
    return buffer.getvalue()


def _render_content_types(sheet_paths: Sequence[str]) -> str:
    part_types = {
        "workbook.xml": "sheet.main",
        **dict.fromkeys(sheet_paths, "worksheet"),
    }
    overrides = "".join(
        f'<Override PartName="/xl/{path}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for path, part_type in part_types.items()
    )
    default = f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
    return f'<Types xmlns="{_PACKAGE_NS}/content-types">{default}{overrides}</Types>'


def _render_relationships(rel_type: str, targets: Sequence[str]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, target in enumerate(targets, 1)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{entries}</Relationships>'
    )


def _render_worksheet(rows: Iterable[Cells]) -> Iterator[str]:
    yield f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'
    column_letters: list[str] = []
    for row_no, cells in enumerate(rows, 1):
        column_letters += map(
            _to_column_letters, range(len(column_letters), len(cells))
        )
        cells_xml = [
            f'<c r="{column}{row_no}" t="inlineStr"><is><t xml:space="preserve">'
            f"{_NEEDS_ESCAPE_RE.sub(_escape, text)}</t></is></c>"
            for column, text in zip(column_letters, cells, strict=False)
            if text
        ]
        yield f'<row r="{row_no}">{"".join(cells_xml)}</row>'
    yield "</sheetData></worksheet>"


def _to_column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_to_column_letters(quotient - 1) if quotient else "") + ascii_uppercase[
        remainder
    ]


def _escape(match: re.Match[str]) -> str:
    return _XML_ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_"
