"""Classify why Spark failed to parse a string as a JSON object.

Spark's parser does not distinguish malformed JSON from valid JSON that exceeds its limits, so
the few strings that it rejects are parsed again in Python.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def classify_json_error(rejected_text: Column | str) -> Column:
    """Return `missing`, `malformed`, `not_an_object`, `repeated_name` or `beyond_parser_limits`.

    The parser limits are 20 million characters per string, 50,000 per key, 1,000 digits per number
    and 1,000 levels of nesting.
    """

    def classify_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(_classify_error, texts.to_pylist()), pa.string())

    return F.arrow_udf(classify_batch, "string")(F.make_valid_utf8(rejected_text))


def _classify_error(text: str | None) -> str:
    has_duplicate_keys = False

    def detect_duplicate_keys(pairs: list[tuple]) -> dict:
        nonlocal has_duplicate_keys
        has_duplicate_keys |= len(dict(pairs)) < len(pairs)
        return {}

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    if text is None:
        return "missing"
    try:
        value = json.loads(
            text,
            object_pairs_hook=detect_duplicate_keys,
            parse_int=str,
            parse_constant=reject_constant,
        )
    except RecursionError:
        return "beyond_parser_limits"
    except ValueError:
        return "malformed"
    if not isinstance(value, dict):
        return "not_an_object"
    return "repeated_name" if has_duplicate_keys else "beyond_parser_limits"
