"""Example-based tests for reports and comments."""

import json
import random

import pytest

from sheetwarden import HelpLink, Options
from sheetwarden.functions.tab_names import tab_names
from sheetwarden.operators import comments, details, findings, reports
from sheetwarden.operators.responses import (
    REPORT_FIELDS,
    parse_runs,
    parse_runs_for_reports,
)
from tests.brute_force.common import group_by
from tests.brute_force.runs import build_detail_tab_names
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import finding, response, run


def build_runs_from_responses(table, *responses):
    rows = [run(run_id, text) for run_id, text in enumerate(responses)]
    return parse_runs(table("validator_responses", rows), REPORT_FIELDS)


def collect_sheets_by_run(runs, options=Options()):
    return {
        report["run_id"]: {name: dict(columns) for name, columns in report["sheets"]}
        for report in reports.build_reports(runs, options).collect()
    }


def test_detail_row_limit_truncates_the_finding_that_exceeds_it(table):
    cases = [
        ([3, 4, 2], [3, 2, 0], True),
        ([9], [5], True),
        ([3, 2], [3, 2], False),
        ([5, 0], [5, 0], True),
        ([0, 4, 0], [0, 4, 0], False),
    ]
    responses = [
        response(errors=[finding("R", {"n": [1] * n}) for n in sizes])
        for sizes, _, _ in cases
    ]
    budget_df = details.summarize_detail_budget(
        build_runs_from_responses(table, *responses), Options(max_detail_rows=5)
    )
    rows_by_run = group_by(
        budget_df.orderBy("seq").collect(), lambda row: row["run_id"]
    )
    for run_id, (_, expected_counts, is_truncated) in enumerate(cases):
        assert [row["kept_rows"] for row in rows_by_run[run_id]] == expected_counts
        assert {row["run_truncated"] for row in rows_by_run[run_id]} == {is_truncated}


def test_report_layouts_for_no_issues_scalar_details_and_list_details(table):
    no_issues = response(True, passed=[finding("P")], admin_info=[finding("A")])
    scalar_details = response(errors=[finding("E", {"Row": 1, "Value": "a"})])
    list_details = response(
        info=[finding("I")], errors=[finding("E", {"Row": [1, 2], "Value": ["a", "b"]})]
    )
    sheets = collect_sheets_by_run(
        build_runs_from_responses(table, no_issues, scalar_details, list_details)
    )
    assert sheets[0] == {
        "Validation Summary": dict.fromkeys(reports.SUMMARY_HEADERS.values(), [])
    }
    assert list(sheets[1]) == ["read_me", "Validation Summary", "Detailed Findings"]
    assert list(sheets[2]) == ["read_me", "Validation Summary", "Details - E"]
    assert sheets[2]["Validation Summary"]["Rule"] == ["E", "I"]
    assert sheets[2]["Details - E"] == {"Row": ["1", "2"], "Value": ["a", "b"]}


def test_truncated_report_keeps_full_summary_and_drops_columns_past_the_limit(table):
    errors = [
        finding("A", {"x": [1]}),
        finding("A", {"y": [None, True, 3]}),
        finding("A", {"z": [5]}),
        finding("B", {"x": [6]}),
    ]
    sheets = collect_sheets_by_run(
        build_runs_from_responses(table, response(errors=errors)),
        Options(max_detail_rows=3),
    )[0]
    assert sheets["Validation Summary"]["Rule"] == [
        "Export Truncated",
        "A",
        "A",
        "A",
        "B",
    ]
    assert "first 3 rows" in sheets["Validation Summary"]["Message"][0]
    assert sheets["Details - A"] == {"x": ["1", None, None], "y": [None, "", "True"]}
    assert "Details - B" not in sheets


@pytest.mark.parametrize("budget", [0, 3, 5, 100])
def test_renders_only_rows_included_in_the_report(table, budget):
    buckets = {
        "passed": [finding("P", {"n": [1, 2]})],
        "info": [finding("I", {"n": [1, 2, 3, 4]})],
        "warning": [
            finding("Scalars", {"n": 1}),
            finding("Ragged", {"n": [1, 2], "m": [1]}),
        ],
        "error": [finding("Shadowed", {"n": [1, 2, 3]})],
        "errors": [finding("Empty", {"n": []}), "stray", finding("E", {"n": [1, 2]})],
    }
    responses = table("validator_responses", [run(1, json.dumps(buckets))])
    options = Options(max_detail_rows=budget)
    runs = parse_runs_for_reports(responses, options)
    detail_tables = [
        row["detail_table"] for row in runs.first()["findings"] if row["detail_table"]
    ]
    assert sum(len(columns[0]["cells"]) for columns in detail_tables) == min(budget, 7)
    assert collect_sheets_by_run(runs, options) == collect_sheets_by_run(
        parse_runs(responses, REPORT_FIELDS), options
    )


def test_tab_names_resolve_collisions(spark):
    rng = random.Random(5)
    fragments = ["a", "A", "/", "_1", "_2", "é" * 10, "É" * 10]
    cases = [
        ["A/B", "AB", "AB_1"],
        *(
            ["".join(rng.choices(fragments, k=3)) for _ in range(size)]
            for size in range(0, 120, 3)
        ),
    ]
    df = spark.createDataFrame([(rules,) for rules in cases], "rules array<string>")
    actual = [
        names for (names,) in df.select(tab_names("rules", "Details - ")).collect()
    ]
    assert actual[0] == ["Details - AB", "Details - AB_1", "Details - AB_1_1"]
    assert actual == [build_detail_tab_names(rules) for rules in cases]


def test_finding_counts_and_passed_rules_summary(table):
    response_json = response(
        errors=[finding("Mandatory"), finding("Mandatory")],
        warnings=[finding("MissingSheet")],
        info=[finding("UniqueColumn")],
        passed=[
            finding(rule)
            for rule in ("UniqueColumn", "MissingSheet", "DuplicateSheetMatches")
        ],
    )
    runs = build_runs_from_responses(table, response_json)
    assert_same_rows(
        collect_rows(findings.count_findings_by_rule(runs)),
        [
            (0, "errors", "Mandatory", "Error", 2, 1),
            (0, "warnings", "MissingSheet", "Warning", 1, 2),
        ],
    )
    assert collect_rows(findings.summarize_passed_rules(runs)) == [
        (0, 2, "DuplicateSheetMatches, UniqueColumn")
    ]


def test_comments_respect_options(spark, table):
    runs = build_runs_from_responses(table, response())
    tickets = spark.createDataFrame(
        [], "issue_key string, requested_action string, resource_url string"
    )

    def render_comment(**overrides):
        comment_json = comments.build_run_comments(
            runs, tickets, Options(**overrides)
        ).first()["comment_json"]
        return json.dumps(json.loads(comment_json))

    without_help = render_comment(
        help_links=(), service_version='v"1', report_prefix="QA-", max_file_bytes=0
    )
    assert "Help" not in without_help
    assert all(
        text in without_help for text in ('v\\"1', "QA-K-1.xlsx", "upload limit")
    )
    with_help = render_comment(
        help_links=(HelpLink("Mine", "u", "jm"), HelpLink("Not mine", "u", "kii"))
    )
    assert "Mine" in with_help and "Not mine" not in with_help


def test_deeply_nested_details_do_not_fail_the_job(table):
    deep_json, too_deep_json = (
        '{"a":' * depth + "1" + "}" * depth for depth in (990, 5000)
    )
    template = response(errors=[finding("R", {"value": ["NESTED"]})])
    responses = [
        template.replace('"NESTED"', nested) for nested in (deep_json, too_deep_json)
    ]
    sheets = collect_sheets_by_run(build_runs_from_responses(table, *responses))
    assert sheets[0]["Details - R"] == {"value": [deep_json]}
    assert sheets[1]["Validation Summary"]["Rule"] == ["SCHEMA_MISMATCH"]
