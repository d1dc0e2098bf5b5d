"""Extended validation rules: cross-sheet checks and configurable plausibility checks."""

from __future__ import annotations

import functools
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.cells import (
    EXACT_DECIMAL_TYPE,
    as_comparable,
    schema_violation,
)
from sheetwarden.functions.times import utc_date
from sheetwarden.operators import checks, cleaning
from sheetwarden.operators.datasets import DATASET_KEY, Datasets
from sheetwarden.operators.rules import ROSTER_SIZE_RULE, STANDARD_RULES, Rule
from sheetwarden.operators.skew import lookup_join

# One row per column name, with its inclusive lower and upper bounds. Null means unbounded.
LIMITS_SCHEMA = (
    f"column_name string, low {EXACT_DECIMAL_TYPE}, high {EXACT_DECIMAL_TYPE}"
)


def implausible_cells(datasets: Datasets, limits: DataFrame) -> DataFrame:
    """Find well-formed cells with out-of-range values: `too_low`, `too_high` or `future_date`.

    Numeric columns not listed in `limits` only have to be non-negative. A date is in the future
    if it is later than the UTC date on which its file landed.
    """
    landing_dates = datasets.files.select(
        *DATASET_KEY, utc_date("landed_at").alias("landed_on")
    )
    dated_datasets = replace(
        datasets,
        sheets=lookup_join(datasets.sheets, landing_dates, DATASET_KEY, "inner"),
    )
    exact_bounds = F.struct("low", "high")
    rounded_bounds = exact_bounds.cast("struct<low: double, high: double>")
    bounds = limits.select(
        "column_name", exact_bounds.alias("bounds"), rounded_bounds.alias("rounded")
    )
    cells = lookup_join(
        dated_datasets.specified_cells().where("data_type != 'text'"),
        bounds,
        ["column_name"],
    )

    value = F.col("value")
    data_type = F.col("data_type")
    well_formed = schema_violation(
        value, data_type, F.lit(None).cast("array<string>")
    ).isNull()
    lower_bound = F.when(F.isnull("bounds"), 0).otherwise(F.col("bounds.low"))
    is_future_date = value.try_cast("date") > F.col("landed_on")
    problem = (
        F.when(data_type == "date", F.when(is_future_date, "future_date"))
        .when(as_comparable(value) < lower_bound, "too_low")
        .when(as_comparable(value) > F.col("bounds.high"), "too_high")
    )
    # Rounding is monotonic, so a double strictly within the rounded bounds is always in range.
    # This prefilter skips the regex checks and exact decimal arithmetic for nearly all cells.
    double_value = value.try_cast("double")
    rounded_lower_bound = F.when(F.isnull("rounded"), 0.0).otherwise(
        F.col("rounded.low")
    )
    maybe_out_of_range = (double_value <= rounded_lower_bound) | (
        double_value >= F.col("rounded.high")
    )
    is_candidate = F.when(data_type == "date", is_future_date).otherwise(
        maybe_out_of_range
    )
    checked_cells = cells.withColumn(
        "problem", F.when(is_candidate, F.when(well_formed, problem))
    )
    violations = checked_cells.dropna(subset="problem")
    cell_key = (*DATASET_KEY, "sheet_name", "row_no", "column_name")
    return violations.select(*cell_key, "problem", "cell_text").distinct()


def plausibility_rule(limits: DataFrame) -> Rule:
    """Build a rule that warns about `implausible_cells`. `limits` must match `LIMITS_SCHEMA`."""
    return Rule(
        "Plausibility",
        functools.partial(implausible_cells, limits=limits),
        "Values lie outside the believable range",
        bucket="warnings",
        fields={"value": "cell_text"},
        by_column=True,
    )


def extended_rules(limits: DataFrame) -> tuple[Rule, ...]:
    """Return the standard rules, the cross-sheet checks and a plausibility rule using `limits`."""
    return (
        *STANDARD_RULES,
        Rule(
            "RemovedRecords",
            cleaning.removal_discrepancies,
            "Records were added or removed in ways that the cleaning log does not explain",
        ),
        Rule(
            "SheetLinks",
            checks.orphan_rows,
            "Rows refer to a record that the clean data lacks",
            fields={"value": "parent_id"},
            by_content=True,
        ),
        ROSTER_SIZE_RULE,
        plausibility_rule(limits),
    )
