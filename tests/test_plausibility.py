"""Tests for numeric values at and within the plausibility limits."""

from decimal import Decimal

from pyspark.sql import functions as F

from sheetwarden.operators import rule_packs
from sheetwarden.operators.datasets import Datasets
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import sheet_rows


def test_only_boundary_values_use_exact_comparison(odd, table, monkeypatch):
    in_range = "17.0625001"
    below_min = "0.0" + "9" * 30
    above_max = "30." + "0" * 30 + "1"
    original_as_comparable = rule_packs.as_comparable

    def guarded_as_comparable(value):
        return F.when(value == in_range, F.raise_error("compared exactly")).otherwise(
            original_as_comparable(value)
        )

    monkeypatch.setattr(rule_packs, "as_comparable", guarded_as_comparable)
    values = ["cost", in_range, below_min, above_max, "0.1", "30", "1e9", "9" * 400]
    rows_df = table(
        "sheet_rows", sheet_rows({1: {"cleaned": [[value] for value in values]}})
    )
    limits_df = odd.spark.createDataFrame(
        [("cost", Decimal("0.1"), Decimal(30))], rule_packs.LIMITS_SCHEMA
    )
    implausible_df = rule_packs.implausible_cells(
        Datasets.open(odd.with_tables(sheet_rows=rows_df)), limits_df
    )
    expected = [
        (below_min, "too_low"),
        (above_max, "too_high"),
        ("9" * 400, "too_high"),
    ]
    assert_same_rows(
        collect_rows(implausible_df.select("cell_text", "problem")), expected
    )
