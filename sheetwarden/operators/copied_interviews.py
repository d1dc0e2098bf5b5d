"""Detect near-duplicate survey records within a sheet.

Pairwise comparison is avoided because a sheet filled by copying has quadratically many matching
pairs. Records with identical answers are deduplicated into one variant. Two variants differ only
within a set of columns if they are equal once that set is masked. Each variant is therefore
assigned to one group per mask, and all results derive from the groups' sizes and first members.

Variants that differ in `k` columns match on at least one of any `k + 1` disjoint column slices.
The slices serve as blocking keys: only variants that share one with another variant are masked,
which prunes nearly all records of a wide sheet.

In a narrow sheet, single slices often match by chance. Records are therefore prefiltered with a
stricter test of the same kind: near-duplicates match on at least two of any `k + 2` slices.
"""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.functions.text import fill_null, strip_to_null
from sheetwarden.operators.datasets import CLEAN, DATASET_KEY, Datasets
from sheetwarden.operators.rules import Rule
from sheetwarden.operators.skew import lookup_join
from sheetwarden.sources.workspace import materialize

_SHEET_KEY = (*DATASET_KEY, "sheet_name")
# Answers are fingerprinted with two 64-bit hashes. A column is masked by XORing out its hashes.
_HASH_HALVES = ("low", "high")
_VIOLATION_FIELD_MAP = {
    "occurrences": "alike_records",
    "value": "nearest_record_id",
    "column_name": "differing_columns",
}


def copied_interviews_rule(max_differing: int = 2, min_shared: int = 5) -> Rule:
    """Build a warning rule for `copied_interviews`, with the nearest record's id as `value`."""
    return Rule(
        "CopiedInterview",
        functools.partial(
            copied_interviews, max_differing=max_differing, min_shared=min_shared
        ),
        "Records repeat the answers of another record",
        bucket="warnings",
        fields=_VIOLATION_FIELD_MAP,
        details=("sheet_name", "row_no", "record_id", *_VIOLATION_FIELD_MAP.values()),
        by_content=True,
    )


def copied_interviews(
    datasets: Datasets, max_differing: int = 2, min_shared: int = 5
) -> DataFrame:
    """Return the near-duplicate records of clean sheets, with match counts as `alike_records`.

    Records are compared on their stripped values in the spec's columns, excluding the key. Two
    records match if they differ in at most `max_differing` columns and share at least `min_shared`
    non-blank values. `nearest_record_id` is the match with the fewest `differing_columns`, with
    ties broken by the lowest row number.
    """
    if min(max_differing, min_shared) < 0:
        raise ValueError("neither limit may be negative")
    compared_indexes = F.filter(
        "cell_indexes", lambda index: (index >= 0) & (index != F.col("key_index"))
    )
    sheets = datasets.matching(CLEAN).withColumn("compared", compared_indexes)
    eligible = _extract_records(datasets, sheets).where(F.col("filled") >= min_shared)
    records = materialize(
        _with_signature(_prefilter_records(eligible, max_differing + 2))
    )

    signatures = records.select(*_SHEET_KEY, "place", "signature")
    nearest = struct_of(differing=F.size("mask"), place="other", mask="mask")
    exact_matches = _with_signature_matches(
        signatures.withColumns({"copies": F.lit(1), "mask": _empty_column_indices()})
    )
    near_matches = _with_signature_matches(
        _masked(_find_candidates(records, max_differing + 1), max_differing, min_shared)
    )
    variant_stats = near_matches.groupBy(F.col("variant").alias("signature")).agg(
        F.sum(F.col("others") * F.col("weight")).alias("others"),
        F.min(nearest).alias("nearest"),
    )
    duplicates = (
        lookup_join(signatures, variant_stats, ["signature"], "inner")
        .unionByName(
            exact_matches.select(
                *signatures.columns, "others", nearest.alias("nearest")
            )
        )
        .groupBy(*_SHEET_KEY, "place")
        .agg(F.sum("others").alias("alike_records"), F.min("nearest").alias("nearest"))
    )
    differing_names = F.transform(
        "nearest.mask", lambda index: F.get("header", F.get("compared", index))
    )
    return lookup_join(
        duplicates,
        sheets.select(*_SHEET_KEY, "header", "compared"),
        _SHEET_KEY,
        "inner",
    ).select(
        *_SHEET_KEY,
        "place.record_id",
        "place.row_no",
        "alike_records",
        F.col("nearest.place.record_id").alias("nearest_record_id"),
        F.array_join(F.sort_array(differing_names), ",").alias("differing_columns"),
    )


def _empty_column_indices() -> Column:
    return F.array().cast("array<int>")


def _xor_hashes(hashes: Column, start: Column) -> Column:
    def xor(total: Column, x: Column) -> Column:
        return struct_of(
            **{half: total[half].bitwiseXOR(x[half]) for half in _HASH_HALVES}
        )

    return F.aggregate(hashes, start, xor)


def _hash_values(*values: Column | str) -> Column:
    return struct_of(
        **{half: F.xxhash64(F.lit(half), *values) for half in _HASH_HALVES}
    )


def _extract_records(datasets: Datasets, sheets: DataFrame) -> DataFrame:
    """Return each record's location (`place`), compared `values` and non-blank count (`filled`)."""
    values = F.transform("compared", lambda index: strip_to_null(F.get("cells", index)))
    return (
        datasets.keyed_rows(sheets)
        .groupBy("record_id", *_SHEET_KEY)
        .agg(
            F.min("row_no").alias("row_no"), F.min_by(values, "row_no").alias("values")
        )
        .select(
            *_SHEET_KEY,
            F.struct("row_no", "record_id").alias("place"),
            "values",
            F.size(F.array_compact("values")).alias("filled"),
        )
    )


def _prefilter_records(records: DataFrame, num_slices: int) -> DataFrame:
    """Keep records that match another on two interleaved column slices, allowing false positives."""

    def hash_slice(slice_no: int) -> Column:
        slice_values = F.filter("values", lambda _, i: i % num_slices == slice_no)
        return F.xxhash64(*_SHEET_KEY, F.lit(slice_no), slice_values)

    records = materialize(records)
    record_key = F.xxhash64(*_SHEET_KEY, "place")
    slice_hashes = {
        f"slice_{slice_no}": hash_slice(slice_no) for slice_no in range(num_slices)
    }
    pair_hashes = F.array(
        *(F.xxhash64(*pair) for pair in itertools.combinations(slice_hashes, 2))
    )
    sliced = records.withColumns({"tag": record_key, **slice_hashes})
    slice_pairs = sliced.select("tag", F.explode_outer(pair_hashes).alias("pair"))
    shared_pairs = materialize(
        slice_pairs.groupBy("pair").count().where("count > 1").select("pair")
    )
    candidate_keys = materialize(
        lookup_join(slice_pairs, shared_pairs, ["pair"], "left_semi")
        .select("tag")
        .distinct()
    )
    return lookup_join(
        records, candidate_keys, ["tag"], "left_semi", computed={"tag": record_key}
    )


def _with_signature(records: DataFrame) -> DataFrame:
    """Replace `values` with hashed `answers`, and add a `signature` of the answers and sheet."""

    def hash_answer(value: Column, index: Column) -> Column:
        return _hash_values(index, fill_null(value)).withField(
            "filled", value.isNotNull()
        )

    signature = _xor_hashes(F.col("answers"), _hash_values(*_SHEET_KEY))
    hashed = records.withColumn("answers", F.transform("values", hash_answer))
    return hashed.withColumn("signature", signature).drop("values")


def _find_candidates(records: DataFrame, num_slices: int) -> DataFrame:
    """Return the variants that match another on one of `num_slices` interleaved column slices."""

    def hash_slice(slice_no: int) -> Column:
        return F.xxhash64(
            *_SHEET_KEY,
            F.filter("answers.low", lambda _, i: i % num_slices == slice_no),
        )

    first_values = (
        F.first(name).alias(name) for name in (*_SHEET_KEY, "answers", "filled")
    )
    aggregates = F.count("*").alias("copies"), F.min("place").alias("place")
    variants = materialize(records.groupBy("signature").agg(*aggregates, *first_values))
    slice_hashes = F.explode(F.array(*map(hash_slice, range(num_slices))))
    sliced = variants.select("signature", slice_hashes.alias("slice"))
    shared_slices = sliced.groupBy("slice").count().where("count > 1")
    return variants.join(
        lookup_join(sliced, shared_slices, ["slice"], "left_semi"),
        "signature",
        "left_semi",
    )


def _masked(variants: DataFrame, max_differing: int, min_shared: int) -> DataFrame:
    """Return one row per variant and `mask` leaving at least `min_shared` values, with a `weight`.

    A record that differs in one column appears in the group of every mask covering that column.
    Inclusion-exclusion over the wider masks makes the weights of those groups sum to exactly 1.
    """
    masked = variants.withColumn("mask", _empty_column_indices())
    num_columns = F.size("answers")
    for mask_size in range(max_differing):
        # Extend each mask with a later column. Index `num_columns` is a sentinel that ends the mask.
        next_index = F.when(
            F.size("mask") == mask_size, F.coalesce(F.array_max("mask") + 1, F.lit(0))
        )
        column_index = F.explode(
            F.sequence(F.coalesce(next_index, num_columns), num_columns)
        )
        extended_mask = F.when(
            F.col("column") < num_columns, F.array_append("mask", F.col("column"))
        )
        masked = masked.withColumn("column", column_index).withColumn(
            "mask", F.coalesce(extended_mask, "mask")
        )

    masked_answers = F.transform("mask", lambda index: F.get("answers", index))
    unmasked_count = F.col("filled") - F.size(
        F.filter(masked_answers, lambda answer: answer["filled"])
    )
    shared, weight = F.col("shared"), F.lit(0)
    for num_values, num_blanks in itertools.product(range(max_differing + 1), repeat=2):
        if (max_mask_size := max_differing - num_values - num_blanks) >= 0:
            combinations = _binomial_coefficient(
                shared, num_values
            ) * _binomial_coefficient(num_columns - F.size("mask") - shared, num_blanks)
            within_limits = (F.size("mask") <= max_mask_size) & (
                shared - num_values >= min_shared
            )
            weight += F.when(
                within_limits, (-1) ** (num_values + num_blanks) * combinations
            ).otherwise(0)
    eligible = masked.withColumn("shared", unmasked_count).where(shared >= min_shared)
    return eligible.select(
        F.col("signature").alias("variant"),
        _xor_hashes(masked_answers, F.col("signature")).alias("signature"),
        weight.alias("weight"),
        "place",
        "copies",
        "mask",
    )


def _binomial_coefficient(total: Column, count: int) -> Column:
    falling_factorial = math.prod(
        (total - i for i in range(count)), start=F.lit(1).cast("bigint")
    )
    return F.call_function("div", falling_factorial, F.lit(math.factorial(count)))


def _with_signature_matches(rows: DataFrame) -> DataFrame:
    """Keep the rows that share their `signature` with another row.

    Adds `others`, the total `copies` of the other rows, and `other`, their lowest `place`.
    """
    groups = rows.groupBy("signature").agg(
        F.sum("copies").alias("total"),
        F.min("place.row_no").alias("least"),
        F.count("*").alias("members"),
    )
    members = materialize(
        lookup_join(rows, groups.where("members > 1"), ["signature"], "inner")
    )
    is_first = F.col("place.row_no") == F.col("least")
    first_two_members = members.groupBy("signature").agg(
        F.min("place").alias("first"),
        F.min(F.when(~is_first, F.col("place"))).alias("second"),
    )
    return lookup_join(members, first_two_members, ["signature"], "inner").withColumns(
        {
            "others": F.col("total") - F.col("copies"),
            "other": F.when(is_first, F.col("second")).otherwise(F.col("first")),
        }
    )
