"""Build ticket comments as JSON document trees.

A tree consists of plain dicts, with columns for the per-row values. `render` serializes the static
parts once, when the plan is built, so that each row costs only a string concatenation.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLACEHOLDER = "\0"


@dataclass(frozen=True)
class RenderedNodes:
    """Sibling nodes that are already rendered as comma-separated JSON."""

    json: Column


Node = dict[str, Any] | RenderedNodes
STRONG = {"type": "strong"}
EMPHASIS = {"type": "em"}
DIVIDER = {"type": "rule"}


def splice(*rendered_nodes: Column) -> RenderedNodes:
    """Insert rendered nodes, or arrays of them, into a tree, skipping nulls."""
    return RenderedNodes(F.concat_ws(",", *rendered_nodes))


def document(*blocks: Node) -> Node:
    return {"version": 1, "type": "doc", "content": blocks}


def text(value: Column | str, *marks: Node) -> Node:
    return {"type": "text", "text": value, **({"marks": marks} if marks else {})}


def link_to(url: Column | str) -> Node:
    return {"type": "link", "attrs": {"href": url}}


def paragraph(*inlines: Node) -> Node:
    return {"type": "paragraph", "content": inlines}


def panel(panel_type: Column | str, *blocks: Node) -> Node:
    return {"type": "panel", "attrs": {"panelType": panel_type}, "content": blocks}


def bullet(*inlines: Node) -> Node:
    return {"type": "listItem", "content": [paragraph(*inlines)]}


def bullet_list(*bullets: Node) -> Node:
    return {"type": "bulletList", "content": bullets}


def table_row(*values: Column | str, header: bool = False) -> Node:
    cell_type = "tableHeader" if header else "tableCell"
    cells = [
        {"type": cell_type, "content": [paragraph(text(value))]} for value in values
    ]
    return {"type": "tableRow", "content": cells}


def table(*rows: Node) -> Node:
    return {"type": "table", "content": rows}


def render(*nodes: Node) -> Column:
    """Serialize `nodes` to comma-separated JSON."""
    values: list[Column] = []

    def replace_with_placeholder(value: RenderedNodes | Column) -> str:
        values.append(
            value.json if isinstance(value, RenderedNodes) else _to_json_string(value)
        )
        return _PLACEHOLDER

    template = json.dumps(
        nodes,
        default=replace_with_placeholder,
        ensure_ascii=False,
        separators=(",", ":"),
    )
    first, *rest = template[1:-1].split(json.dumps(_PLACEHOLDER))
    parts = [F.lit(first)]
    for value, literal in zip(values, rest, strict=True):
        parts += [value, F.lit(literal)]
    return F.concat(*parts)


def _to_json_string(value: Column) -> Column:
    return F.btrim(F.to_json(F.array(value.cast("string"))), F.lit("[]"))
