"""Parsing and validation of spreadsheet cells, which are always stored as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwarden.functions.columns import map_values, cached_expression
from sheetwarden.functions.text import strip_to_null
from sheetwarden.functions.times import ISO_DATE_PATTERN


def index_of(names: Column | str, name: Column | str) -> Column:
    """Return the first 0-based index of `name` (a column or literal) in `names`, or -1."""
    return F.array_position(names, name).cast("int") - 1


@cached_expression
def value_at(index: str, cells: str = "cells") -> Column:
    """Return the stripped cell at the position in column `index`, or null if blank or missing."""
    return strip_to_null(F.get(cells, F.col(index)))


def is_integer(value: Column) -> Column:
    """Check for an optional sign followed by one or more ASCII digits, with no length limit."""
    return value.rlike(r"^[+-]?\d+\z")


def is_decimal(value: Column) -> Column:
    """Check for an integer with an optional fraction and no exponent or thousands separators."""
    return value.rlike(r"^[+-]?\d+(?:\.\d+)?\z")


def is_date(value: Column) -> Column:
    """Check for a valid calendar date in exactly the format `YYYY-MM-DD`."""
    return value.rlike(rf"^{ISO_DATE_PATTERN}\z") & value.try_cast("date").isNotNull()


# Checks for the declared types other than `text`, narrowest type first.
TYPE_CHECKS = {"integer": is_integer, "decimal": is_decimal, "date": is_date}


def as_number(value: Column) -> Column:
    """Cast a stripped value to double, or return null if it is not a decimal."""
    return F.when(is_decimal(value), value.cast("double"))


# Values of this type can be compared exactly with the result of `as_comparable`.
EXACT_DECIMAL_TYPE = "decimal(36,10)"


def as_comparable(value: Column) -> Column:
    """Cast a decimal string of any length, preserving comparisons with `EXACT_DECIMAL_TYPE` values.

    Beyond the tenth decimal place, it only matters whether any digit is nonzero.
    """
    truncated = F.regexp_replace(value, r"(\.\d{10})0*+([1-9]?)\d*", "$1$2")
    overflow_value = F.concat(F.regexp_extract(value, "^-?", 0), F.lit("9" * 27))
    return F.coalesce(
        truncated.try_cast("decimal(38,11)"), overflow_value.cast("decimal(38,11)")
    )


def schema_violation(
    value: Column, data_type: Column, allowed_values: Column
) -> Column:
    """Return `wrong_type` or `not_allowed` if a stripped value violates its spec, else null."""
    matches_type = map_values(
        data_type,
        {name: check(value) for name, check in TYPE_CHECKS.items()},
        default=True,
    )
    return F.when(~matches_type, "wrong_type").when(
        ~F.array_contains(allowed_values, value), "not_allowed"
    )
