"""Tests that rules evaluated together share a single scan of the sheet rows."""

from sheetwarden.operators.datasets import Datasets
from sheetwarden.operators.rule_packs import LIMITS_SCHEMA, extended_rules
from sheetwarden.operators.validation import find_violations
from tests.comparing import get_executed_plan


def test_rules_share_one_scan_even_when_sheets_can_be_broadcast(odd):
    rules = extended_rules(odd.spark.createDataFrame([], LIMITS_SCHEMA))
    plan = get_executed_plan(find_violations(Datasets.open(odd).materialized(), rules))
    assert (
        sum("FileScan" in line and "cells#" in line for line in plan.splitlines()) == 1
    )
