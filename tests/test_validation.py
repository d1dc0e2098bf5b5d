"""Tests for the validation jobs' output tables, responses, custom rules and rule packs."""

import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetwarden import Options, Warehouse
from sheetwarden.functions.cells import as_comparable
from sheetwarden.operators.datasets import Datasets
from sheetwarden.operators.responses import parse_runs
from sheetwarden.operators.rule_packs import LIMITS_SCHEMA, implausible_cells
from sheetwarden.operators.rules import ROSTER_SIZE_RULE, STANDARD_RULES, Rule
from sheetwarden.operators.validation import validate
from sheetwarden.operators.validators import enough_rows
from sheetwarden.plans.outside_validation import run_external_validation
from sheetwarden.plans.validation import (
    open_datasets,
    run_dataset_validation,
    run_workbook_validation,
)
from tests import odd_tables
from tests.brute_force.common import group_by
from tests.comparing import assert_same_rows, compute_expected_rows, collect_rows


def short_keys(datasets):
    return datasets.keyed_rows(datasets.matching("raw_data")).where(
        F.length("record_id") < 2
    )


def test_custom_rules_are_reported_like_built_in_rules(odd, output):
    warning_rule = Rule(
        "ShortKey",
        lambda d: short_keys(d).distinct(),
        "Keys are short",
        bucket="warnings",
    )
    tables = run_dataset_validation(
        odd, output, rules=[warning_rule, *STANDARD_RULES, ROSTER_SIZE_RULE]
    )

    schema_violations = tables["violations"].where("rule = 'Schema'")
    columns = ["file_id", "sheet_name", "row_no", "column_name", "problem", "value"]
    expected_non_workbook = [
        row for row in compute_expected_rows("check_schema", odd.root) if row[0] < 20
    ]
    assert_same_rows(
        collect_rows(schema_violations.select(*columns)), expected_non_workbook
    )

    custom_findings = tables["findings"].where(
        "file_id < 3 and rule in ('ShortKey', 'RosterSize')"
    )
    assert_same_rows(
        collect_rows(
            custom_findings.select(
                "file_id", "rule", "bucket", "severity", "sheet_name", "detail_rows"
            )
        ),
        [
            (1, "ShortKey", "warnings", "WARNING", "raw_data", 1),
            (1, "RosterSize", "passed", "PASSED", None, None),
            (2, "ShortKey", "warnings", "WARNING", "DONNÉES BRUTES\t", 4),
            (2, "RosterSize", "errors", "ERROR", "Cleaned", 1),
        ],
    )
    verdicts = tables["verdicts"].where("file_id in (1, 5, 6, 10)")
    assert_same_rows(
        collect_rows(
            verdicts.select("file_id", "success", "admin_errors", "warnings", "passed")
        ),
        [
            (1, True, 0, 1, 7),
            (5, False, 1, 0, 0),
            (6, True, 0, 0, 7),
            (10, False, 1, 0, 0),
        ],
    )
    buckets = group_by(
        tables["findings"].collect(), lambda row: (row["file_id"], row["bucket"])
    )
    for group in buckets.values():
        assert sorted(finding["seq"] for finding in group) == list(range(len(group)))


def test_workbook_responses_parse_strictly_and_reference_every_violation(odd, output):
    options = Options(max_detail_rows=4)
    tables = run_workbook_validation(odd, output, options)
    responses = tables["responses"].select(
        F.col("file_id").alias("run_id"), "response", F.lit("").alias("dataset_type")
    )
    runs = parse_runs(responses, ["detail_rows"], graded=True)
    expected = [
        (row[0], "strict", row[-1])
        for row in compute_expected_rows("validate_workbooks", odd.root)
    ]
    assert_same_rows(
        collect_rows(runs.select("run_id", "parse_tier", "success")), expected
    )

    violations = [
        row.asDict() for row in tables["violations"].where("file_id = 20").collect()
    ]
    errors = json.loads(responses.where("run_id = 20").first()["response"])["errors"]
    for details in (finding["details"] for finding in errors):
        matches = [
            row
            for row in violations
            if details["violations_key"].items() <= row.items()
        ]
        assert details["violations"] == len(matches) and len(details) == 2
    assert (
        sum(finding["details"]["violations"] for finding in errors)
        == len(violations)
        > 5
    )
    corrupt_file_response = json.loads(
        responses.where("run_id = 22").first()["response"]
    )
    assert [finding["rule"] for finding in corrupt_file_response["admin_errors"]] == [
        "Unreadable"
    ]


@pytest.mark.parametrize(
    "rules",
    [
        [],
        [ROSTER_SIZE_RULE, ROSTER_SIZE_RULE],
        [Rule("R", short_keys, "", bucket="passed")],
    ],
)
def test_rejects_invalid_rule_sets(odd, rules):
    with pytest.raises(ValueError):
        validate(Datasets.open(odd), rules)


def test_plausibility_rules(odd, table):
    rows = [
        ["uuid", "hh_size", "day"],
        ["a", "1", "2026-05-03"],
        ["b", " +040", "2026-05-04"],
        ["c", "40.5", "2027-02-30"],
        ["d", "-1", "2027"],
        ["e", "1e9", None],
        ["f", "9" * 60, None],
    ]
    sheets = odd_tables.sheet_rows({1: {"cleaned": rows}, 6: {"clean_data": rows}})
    datasets = Datasets.open(odd.with_tables(sheet_rows=table("sheet_rows", sheets)))
    limits = odd.spark.createDataFrame(
        [("hh_size", Decimal(1), Decimal(40))], LIMITS_SCHEMA
    )
    actual = (
        implausible_cells(datasets, limits)
        .where("file_id = 1")
        .select("problem", "cell_text")
    )
    expected = [
        ("future_date", "2026-05-04"),
        ("too_low", "-1"),
        ("too_high", "9" * 60),
    ]
    assert_same_rows(collect_rows(actual), expected)


def test_numbers_of_any_length_compare_by_value(spark):
    zeros = "0" * 50
    numeric_strings = [
        f"240.{zeros}1",
        f"240.{zeros}",
        f"239.{'9' * 50}",
        f"{zeros}240",
        f"-1{zeros}",
    ]
    number = as_comparable(F.col("value"))
    comparisons = spark.createDataFrame(numeric_strings, "string").select(
        number > 240, number < 240
    )
    assert collect_rows(comparisons) == [
        (Decimal(text) > 240, Decimal(text) < 240) for text in numeric_strings
    ]


def test_open_datasets_returns_only_selected_files_for_large_selections(spark, folders):
    warehouse = Warehouse(spark, folders["large"])
    selected_files = warehouse["dataset_files"].where("file_id % 13 = 0")
    datasets = open_datasets(warehouse, selected_files)
    assert datasets.files.count() == selected_files.count() > 300
    for df in (datasets.rows, datasets.cleaning_log):
        assert collect_rows(df.select(F.col("file_id") % 13).distinct()) == [(0,)]


@pytest.mark.parametrize(("query", "folder"), [("validate_extended_rules", "sample")])
def test_rule_packs_extend_the_standard_rules(result_of, folders, query, folder):
    findings = result_of(query, folder).to_pylist()
    by_file_and_rule = group_by(
        findings, lambda finding: (finding["file_id"], finding["rule"])
    )
    totals = {
        key: sum(row["violations"] for row in group)
        for key, group in by_file_and_rule.items()
    }
    expected_standard = compute_expected_rows("validate_datasets", folders[folder])
    assert all(
        totals[file_id, rule] == count
        for file_id, rule, _, count, _ in expected_standard
    )

    extra_rules = {
        "RemovedRecords": "check_removed_records",
        "SheetLinks": "check_sheet_links",
        "RosterSize": "validate_custom_rule",
    }
    workbook_file_ids = {
        row[0] for row in compute_expected_rows("validate_workbooks", folders[folder])
    }
    assert workbook_file_ids <= {file_id for file_id, _ in totals}
    for rule, check_query in extra_rules.items():
        expected = group_by(
            compute_expected_rows(check_query, folders[folder]), lambda row: row[0]
        )
        actual = {
            file_id: n for (file_id, name), n in totals.items() if name == rule and n
        }
        actual = {
            file_id: n
            for file_id, n in actual.items()
            if file_id not in workbook_file_ids
        }
        assert actual == {file_id: len(rows) for file_id, rows in expected.items()}
    implausible_counts = Counter(
        row[0] for row in compute_expected_rows("check_plausibility", folders[folder])
    )
    warning_counts = {
        file_id: n
        for (file_id, rule), n in totals.items()
        if rule == "Plausibility" and n
    }
    assert warning_counts == implausible_counts
    severities = {row["severity"] for row in findings if row["rule"] == "Plausibility"}
    assert severities == {"WARNING", "PASSED"}


def test_external_validation_retries_only_crashed_calls(odd, output):
    def raise_memory_error(workbook, dataset_type):
        raise MemoryError("made-up crash")

    def run_validator(validator):
        result = run_external_validation(odd, validator, output)
        return {
            row["delivery_id"]: row["error_type"] or row["outcome"]
            for row in result.collect()
        }

    assert set(run_validator(raise_memory_error).values()) == {"MemoryError"}
    completed = {
        delivery_id: outcome
        for delivery_id, outcome in run_validator(enough_rows).items()
        if outcome in ("passed", "failed")
    }
    assert completed and completed.items() <= run_validator(raise_memory_error).items()
    responses = odd.with_tables(validator_responses=f"{output}/responses")[
        "validator_responses"
    ]
    tiers = parse_runs(responses, graded=True).select("parse_tier")
    assert collect_rows(tiers) == [("strict",)] * len(completed)
