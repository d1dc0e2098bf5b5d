"""Hash the inputs that determine a validation result: dataset content, specs and rules."""

from __future__ import annotations

import dataclasses
import functools
import hashlib
from collections.abc import Mapping, Sequence
from types import CodeType, FunctionType, ModuleType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.operators.cleaning import get_latest_changes
from sheetwarden.operators.datasets import Datasets
from sheetwarden.operators.rules import Rule
from sheetwarden.operators.skew import lookup_join

# Rehash each SHA-256 into signed 24-bit parts, so 2^40 rows can be summed without bigint overflow.
_PART_BITS, _PARTS = 24, 10


def with_content_hash(datasets: Datasets, rules_digest: str) -> DataFrame:
    """Return `datasets.files` with a `content` hash; equal hashes imply equal validation results.

    The hash covers the dataset type, the distinct rows without trailing nulls, the latest changes
    in the cleaning log, the type's specs and `rules_digest`. A file with no rows or specs cannot be
    validated and gets a unique hash. Row hashes are summed to avoid sorting or collecting a file.
    """
    non_null_positions = F.transform(
        "cells", lambda cell, index: F.when(cell.isNotNull(), index + 1)
    )
    cells = F.slice("cells", 1, F.zeroifnull(F.array_max(non_null_positions))).alias(
        "cells"
    )
    row_hashes = _sum_row_hashes(
        datasets.rows, F.struct("sheet_name", "row_no", cells), "rows"
    )
    change = F.struct("record_id", "column_name", "logged_value")
    log_hashes = _sum_row_hashes(
        get_latest_changes(datasets.cleaning_log), change, "log"
    )
    spec = F.struct(*sorted(set(datasets.specs.columns) - {"spec_id"}))
    specs_digest = _digest(F.sort_array(F.collect_list(spec))).alias("specs")
    spec_hashes = datasets.specs.groupBy("dataset_type").agg(specs_digest)

    content = struct_of(
        alone=F.when(F.isnull("rows") | F.isnull("specs"), F.col("file_id")),
        rules=F.lit(rules_digest),
        **{name: name for name in ("dataset_type", "rows", "log", "specs")},
    )
    hashed_files = datasets.files.join(row_hashes, "file_id", "left").join(
        log_hashes, "file_id", "left"
    )
    return lookup_join(hashed_files, spec_hashes, ["dataset_type"]).select(
        *datasets.files.columns, _digest(content).alias("content")
    )


def compute_rules_digest(rules: Sequence[Rule], release: str) -> str:
    """Return a digest of `release` and each rule's settings and check function bytecode.

    The digest includes a check's bound values and the functions and plain constants it references.
    Other changes, such as those to class methods, go undetected and require a new `release`.
    """
    if uncacheable := [rule.name for rule in rules if not rule.by_content]:
        raise ValueError(
            f"findings cannot be reused for {', '.join(uncacheable)}: not by_content"
        )
    return hashlib.sha256(repr((release, _spelled(rules, set()))).encode()).hexdigest()


def _digest(value: Column) -> Column:
    return F.sha2(F.to_json(value), 256)


def _sum_row_hashes(rows: DataFrame, value: Column, output_column: str) -> DataFrame:
    digests = rows.select("file_id", F.unhex(_digest(value)).alias("digest")).distinct()
    parts = (F.xxhash64(F.lit(salt), "digest") for salt in range(_PARTS))
    sums = (F.sum(F.shiftright(part, 64 - _PART_BITS)) for part in parts)
    return digests.groupBy("file_id").agg(F.array(*sums).alias(output_column))


def _spelled(value: object, seen: set[FunctionType], strict: bool = True) -> object:
    """Convert `value` to a form stable across processes. If `strict`, reject unsupported types."""
    recurse = functools.partial(_spelled, seen=seen, strict=strict)
    match value:
        case str() | bytes() | int() | float() | slice() | None:
            return value
        case list() | tuple():
            return list(map(recurse, value))
        case set() | frozenset():
            return sorted(map(recurse, value), key=repr)
        case Mapping():
            return recurse(list(value.items()))
        case Rule():
            return recurse(
                [getattr(value, field.name) for field in dataclasses.fields(value)]
            )
        case functools.partial():
            return recurse([value.func, value.args, value.keywords])
        case CodeType():
            return recurse([value.co_code, value.co_consts, value.co_names])
        case FunctionType() if value not in seen and not value.__module__.startswith(
            "pyspark."
        ):
            seen.add(value)
            closure_values = [cell.cell_contents for cell in value.__closure__ or ()]
            global_values = [
                value.__globals__.get(name)
                for name in _get_referenced_names(value.__code__)
            ]
            definition = [
                value.__code__,
                value.__defaults__,
                value.__kwdefaults__,
                closure_values,
            ]
            return recurse(definition), _spelled(global_values, seen, strict=False)
        case FunctionType() | ModuleType() | type():
            return value.__name__
    if strict:
        raise ValueError(
            f"a rule is bound to a {type(value).__name__}, which may change unnoticed"
        )
    return None


def _get_referenced_names(code: CodeType) -> list[str]:
    nested_code = (const for const in code.co_consts if isinstance(const, CodeType))
    return [
        *code.co_names,
        *(name for child in nested_code for name in _get_referenced_names(child)),
    ]
