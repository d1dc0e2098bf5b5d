"""Helpers for composing column expressions."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every step in building a column is a JVM call, and large expressions take thousands. Columns are
# immutable and not bound to a DataFrame, so builders with hashable arguments can be memoized.
cached_expression = functools.cache


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def struct_of(**fields: Column | str) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching `(condition, value)` case, else `default`."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def map_values(
    key: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up `key` in a small static mapping, falling back to `default`."""
    key = as_column(key)
    return first_match(
        ((key == name, value) for name, value in mapping.items()), default
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, which may use it inside array lambdas."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so that it is evaluated once per row, even if downstream filters use it.

    Predicate pushdown inlines a projected expression into each filter, but cannot push those
    filters through a generator. Use this for expensive expressions such as parsing.

    For the same reason, operators explode computed arrays with the `_outer` generators: the plain
    ones make the optimizer add a filter on the array's size, which recomputes the array.
    """
    return F.explode(F.array(value))
