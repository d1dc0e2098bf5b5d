"""Tests for batch job outputs, including after reruns."""

import json
from pathlib import Path

import pytest

from sheetwarden import Options
from sheetwarden.operators.logs import parse_log_lines
from sheetwarden.plans import intake, logs, reporting, tickets, validation
from sheetwarden.sources.keyed import BUCKET_COLUMN
from sheetwarden.sources.partitioned import PartitionedTables
from tests.brute_force.common import load_tables
from tests.brute_force.datasets import workbook_cells
from tests.brute_force.intake import accepted, payload
from tests.brute_force.runs import runs
from tests.brute_force.service import lines
from tests.comparing import (
    assert_same_rows,
    list_data_files,
    compute_expected_rows,
    to_comparable_rows,
    collect_rows,
)
from tests.odd_tables import finding, response, run


def read_json_lines(folder):
    files = Path(folder).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_intake_queues_each_accepted_request_once(odd, output):
    requests_df = odd["webhook_requests"]
    intake.run_intake(requests_df.where("request_id < 40"), output)
    receipts = intake.run_intake(requests_df, output).receipts.collect()

    messages = read_json_lines(f"{output}/queue")
    expected = sorted(request.request_id for request in accepted(load_tables(odd.root)))
    assert sorted(message["request_id"] for message in messages) == expected
    assert all(
        payload(message["body"]) == json.loads(message["body"]) for message in messages
    )
    assert len(receipts) == requests_df.count()
    assert all(
        (receipt["status_code"] == 202) == (not receipt["reason"])
        for receipt in receipts
    )


def test_dead_letters_store_full_payload_without_duplicates(odd, output):
    intake.run_dead_lettering(odd["queue_deliveries"], output, Options(max_retries=4))
    dead_letters_df = intake.run_dead_lettering(
        odd["queue_deliveries"], output, Options(max_retries=4)
    )
    (dead_letter,) = dead_letters_df.where("error_type = 'RuntimeError'").collect()
    assert (dead_letter["dequeue_count"], dead_letter["error_message"]) == (
        5,
        "Exceeded 4 retries",
    )
    assert dead_letter["payload"].asDict() == payload(dead_letter["raw_body"])


def test_backfill_queues_a_ticket_once_per_release(table, output):
    def backfill(*versions):
        rows = [
            run(n, response(version=version), f"K-{n}")
            for n, version in enumerate(versions)
        ]
        intake.run_backfill(table("validator_responses", rows), output)
        return sorted(
            payload(line["body"])["issue_key"]
            for line in read_json_lines(f"{output}/queue")
        )

    assert backfill("2.9.3", "2.10.0") == ["K-0"]
    assert backfill("2.9.3", "2.10.0") == ["K-0"]
    assert backfill("2.9.3", "2.10.0", "3.0.0") == ["K-0", "K-0", "K-1"]


def test_snapshot_load_handles_overlapping_and_out_of_order_batches(odd, output):
    snapshots_df = odd["issue_snapshots"]
    for condition in ("snapshot_id >= 14", "snapshot_id > 0", "snapshot_id in (0, 14)"):
        merged = tickets.load_snapshots(snapshots_df.where(condition), output)
    full_load = tickets.load_snapshots(snapshots_df, f"{output}/at once")
    assert_same_rows(collect_rows(merged.current()), collect_rows(full_load.current()))


def test_statuses_count_each_run_once_across_overlaps_and_a_crash(
    odd, output, crash_in
):
    responses_df = odd["validator_responses"]
    tickets.load_responses(responses_df.where("run_id > 30"), output)
    with crash_in(PartitionedTables, "_apply", after_its_work=False):
        tickets.load_responses(responses_df.where("run_id between 10 and 35"), output)
    statuses = tickets.load_responses(responses_df.where("run_id < 20"), output)
    assert_same_rows(
        collect_rows(statuses.current()),
        compute_expected_rows("issue_status_upsert", odd.root),
    )


@pytest.mark.parametrize(
    ("load", "source", "name", "folder"),
    [
        (tickets.load_snapshots, "issue_snapshots", "tickets", "tickets"),
        (tickets.load_responses, "validator_responses", "statuses", "statuses"),
        (
            tickets.load_transitions,
            "validator_responses",
            "history",
            "transitions/history",
        ),
    ],
)
def test_ticket_tables_store_only_current_rows_and_replay_writes_nothing(
    odd, output, crash_in, load, source, name, folder
):
    source_df = odd[source]
    batches = [source_df.where(source_df[0] % 3 == batch_no) for batch_no in range(3)]
    load(batches[0], output)
    with crash_in(PartitionedTables, "_apply", after_its_work=False):
        load(batches[1], output)
    load(batches[2], output)
    files_before = list_data_files(output)
    load(source_df, output)
    assert list_data_files(output) == files_before
    parquet_df = odd.spark.read.parquet(f"{output}/{folder}").drop(BUCKET_COLUMN)
    assert_same_rows(
        collect_rows(parquet_df),
        collect_rows(load(source_df, f"{output} at once")[name]),
    )


def test_republishing_timestamps_only_new_items(odd, output):
    def publish(warehouse):
        reporting.run_publishing(warehouse, output)
        items = reporting.get_outbox_table(odd.spark, output).current().collect()
        return {
            (item["kind"], item["source_ref"]): item["changed_at"] for item in items
        }

    earlier_df = odd["validator_responses"].where("run_id < 10")
    first = publish(odd.with_tables(validator_responses=earlier_df))
    second = publish(odd)
    assert first.items() < second.items()
    assert all(
        second[key] > max(first.values()) for key in second.keys() - first.keys()
    )


def test_response_ingest_stores_findings_and_replaces_a_run(odd, table, output):
    tables = reporting.run_response_ingest(odd["validator_responses"], output)
    stored_findings = to_comparable_rows(
        "response_findings", tables["findings"].toArrow()
    )
    assert_same_rows(
        stored_findings, compute_expected_rows("response_findings", odd.root)
    )
    broken_runs = [
        (row.run_id, row.response)
        for row in runs(load_tables(odd.root))
        if row.tier == "broken"
    ]
    assert_same_rows(
        collect_rows(tables["quarantine"].select("run_id", "response")), broken_runs
    )

    run_count = tables["runs"].count()
    reporting.run_response_ingest(
        table("validator_responses", [run(2, response(True))]), output
    )
    tables = reporting.get_response_tables(odd.spark, output)
    assert tables["runs"].count() == run_count
    assert tables["runs"].where("run_id = 2").first()["parse_tier"] == "strict"
    assert tables["findings"].where("run_id = 2").isEmpty()
    assert tables["quarantine"].count() == len(broken_runs) - 1


def test_quarantine_distinguishes_invalid_responses_from_exceeded_parser_limits(
    table, output
):
    # These malformed and oversized responses are synthetic.
    oversized = [
        '{"a": "' + "x" * 20_000_001 + '"}',
        '{"' + "a" * 50_001 + '": 1}',
        '{"a": ' + "1" * 5000 + "}",
        *('{"a":' * depth + "1" + "}" * depth for depth in (1001, 100_000)),
    ]
    cases = [
        (None, "missing"),
        *((text, "malformed") for text in ("", '{"a": 1', "{} {}", '{"a": NaN}')),
        ("[{}]", "not_an_object"),
        ('{"a": 1, "a": 2}', "repeated_name"),
        *((text, "beyond_parser_limits") for text in oversized),
    ]
    rows = [run(run_id, text) for run_id, (text, _) in enumerate(cases)]
    tables = reporting.run_response_ingest(table("validator_responses", rows), output)
    reasons = dict(collect_rows(tables["quarantine"].select("run_id", "reason")))
    assert reasons == {run_id: reason for run_id, (_, reason) in enumerate(cases)}


def test_rerun_replaces_entire_report(table, output):
    response_json = response(
        errors=[finding("A", {"x": [1, 2]}), finding("B", {"y": [3]})]
    )
    responses_df = table(
        "validator_responses", [run(1, response_json), run(2, response_json)]
    )
    reporting.run_report_tables(responses_df, output)
    first_run_df = responses_df.where("run_id = 1")
    tables = reporting.run_report_tables(
        first_run_df, output, Options(max_detail_rows=1)
    )
    sheets_df = (
        tables["sheets"]
        .where("sheet_no > 2")
        .select("run_id", "column_names", "data_rows")
    )
    assert_same_rows(
        collect_rows(sheets_df), [(1, ["x"], 1), (2, ["x"], 2), (2, ["y"], 1)]
    )
    cells_df = (
        tables["cells"]
        .where("run_id = 1 and sheet_no > 2")
        .select("row_no", "cell_text")
    )
    assert_same_rows(collect_rows(cells_df), [(0, "x"), (1, "1")])


def test_export_leaves_one_complete_file_per_run(table, output):
    def export(*rules):
        rows = [
            run(n, response(errors=[finding(rule)]), "../K-1")
            for n, rule in enumerate(rules)
        ]
        return reporting.run_workbook_export(
            table("validator_responses", rows), output
        ).collect()

    export("Old", "Kept")
    manifest = sorted(export("New"))
    paths = [Path(entry["path"].removeprefix("file:")) for entry in manifest]
    assert paths == sorted(
        path for path in Path(output, "workbooks").rglob("*") if path.is_file()
    )
    assert [path.stat().st_size for path in paths] == [
        entry["report_bytes"] for entry in manifest
    ]
    for path, rule in zip(paths, ["New", "Kept"], strict=True):
        assert ("Validation Summary", 2, 2, rule) in workbook_cells(path.read_bytes())


def test_log_replay_is_idempotent(odd, output):
    validation.run_log_replay(odd, output)
    validation.run_log_replay(odd, output)
    rebuilt_df = odd.spark.read.parquet(f"{output}/rebuilt_cells").drop(BUCKET_COLUMN)
    assert_same_rows(
        collect_rows(rebuilt_df), compute_expected_rows("cleaning_log_replay", odd.root)
    )


def test_log_ingest_partitions_by_utc_day_without_data_loss(odd, output):
    logs.run_log_ingest(odd["service_logs"].where("line_id < 5"), output)
    logs.run_log_ingest(odd["service_logs"], output)
    tables = load_tables(odd.root)

    stored_df = odd.spark.read.parquet(f"{output}/lines")
    expected_days = [(line.line_id, line.at.date()) for line in lines(tables).values()]
    assert_same_rows(
        collect_rows(stored_df.select("line_id", "log_day")), expected_days
    )
    extras = stored_df.where("line_id = 10").first()["extras"]
    assert json.loads(extras["Nested"]) == {"b": [1], "a": None}

    quarantine_df = odd.spark.read.parquet(f"{output}/quarantine").select(
        "line_id", "log_line"
    )
    malformed_rows = [
        row for row in tables.service_logs if row.line_id not in lines(tables)
    ]
    assert_same_rows(
        collect_rows(quarantine_df),
        [(row.line_id, row.log_line) for row in malformed_rows],
    )


def test_log_redaction_removes_only_secrets(odd, output):
    logs.run_log_redaction(odd["service_logs"], output)
    redacted_df = odd.spark.read.parquet(f"{output}/redacted_logs")
    redacted_lines = dict(collect_rows(redacted_df.select("line_id", "log_line")))
    original_lines = lines(load_tables(odd.root))
    assert redacted_lines.keys() == original_lines.keys()
    for line_id, redacted_line in redacted_lines.items():
        expected = json.loads(original_lines[line_id].log_line)
        if link := expected.get("secure_link"):
            expected["secure_link"] = link.split("?")[0].split("#")[0]
        assert json.loads(redacted_line) == expected


def test_audit_trail_is_a_well_formed_log_with_totals(odd, table, output):
    logs.run_stage_audit(odd, output)
    logs.run_stage_audit(odd, output)
    events = read_json_lines(f"{output}/audit")
    totals = read_json_lines(f"{output}/audit_totals")
    assert len(events) == len(compute_expected_rows("run_audit", odd.root))
    assert len(totals) == 2 and totals[0]["duration_ms"] > 0
    levels = [event["level"] for event in events]
    first, second = sorted(totals, key=lambda line: line["timestamp"])
    assert first["events"] == {level: levels.count(level) for level in set(levels)}
    assert second["events"] == dict.fromkeys(levels, 0)
    log_rows = [
        (n, "job", None, json.dumps(line)) for n, line in enumerate(events + totals)
    ]
    assert (
        parse_log_lines(table("service_logs", log_rows))
        .where("not well_formed")
        .isEmpty()
    )
