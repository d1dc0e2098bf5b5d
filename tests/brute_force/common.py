"""Input tables as Python objects, and helpers shared by the reference implementations."""

import functools
import json
from collections import defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq
import regex

MAX_FILE_BYTES = 262_144_000
_OUTER_WHITESPACE_RE = regex.compile(r"^\p{White_Space}+|\p{White_Space}+\Z")


class Tables:
    """Lazily loads each Parquet table in a folder as an attribute holding its deduplicated rows."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        distinct_rows = [
            SimpleNamespace(**row) for row in {repr(row): row for row in rows}.values()
        ]
        setattr(self, name, distinct_rows)
        return distinct_rows


load_tables = functools.cache(Tables)


@functools.cache
def strip(text):
    """Strip leading and trailing whitespace, returning None if the text is blank."""
    return _OUTER_WHITESPACE_RE.sub("", text or "") or None


def normalize_text(text):
    return (strip(text) or "").lower() or None


def group_by(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def get_nested(value, *keys):
    """Return the nested value at `keys`, or None if any key is missing."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def str_or_none(value):
    return value if type(value) is str else None


def parse_json_object(text, **hooks):
    """Parse `text` as a standard JSON object, returning None if it is invalid or not an object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant, **hooks)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None
