"""Tests for exporting reports to files."""

from sheetwarden.operators.responses import parse_runs_for_reports
from sheetwarden.plans.reporting import export_report_files
from sheetwarden.sources.workspace import materialize
from tests.comparing import get_executed_plan


def test_workbooks_are_encoded_and_saved_in_one_step_without_batching(odd, output):
    runs_df = materialize(parse_runs_for_reports(odd["validator_responses"]))
    assert (
        get_executed_plan(export_report_files(runs_df, output)).count("ArrowEvalPython")
        == 1
    )
