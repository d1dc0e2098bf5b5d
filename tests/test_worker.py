"""Tests for worker outputs, options and failure recovery in batch and streaming modes."""

import gzip
import json
from collections import Counter
from pathlib import Path

import pytest

from sheetwarden import Options, Warehouse
from sheetwarden.plans import worker as worker_module
from sheetwarden.plans.worker import Worker
from sheetwarden.streaming.worker import start_worker
from tests.brute_force.common import group_by, load_tables
from tests.brute_force.datasets import workbook_cells, worker_reports
from tests.comparing import assert_same_rows, compute_expected_rows, collect_rows
from tests.handmade_xlsx import build_workbook_from_rows
from tests.landing import LandingZone
from tests.odd_tables import SHARE_URL, make_arrow_table, at, body


def make_delivery_row(delivery_id, payload, message_id=None, dequeue_count=1):
    return (
        delivery_id,
        message_id or f"m{delivery_id}",
        at(),
        at(delivery_id),
        dequeue_count,
        payload,
        None,
    )


def read_report_cells(report):
    return workbook_cells(Path(report["path"].removeprefix("file:")).read_bytes())


def detail_rows(report):
    rows = {(sheet, row_no) for sheet, row_no, _, _ in read_report_cells(report)}
    return sum(sheet.startswith("Details") and row_no > 1 for sheet, row_no in rows)


def get_workbook_storage_usage(output):
    """Return the file count and total bytes of the workbooks directory, counting hard-linked bytes once."""
    file_stats = [
        path.stat() for path in Path(output, "workbooks").rglob("*") if path.is_file()
    ]
    return len(file_stats), sum(
        {stat.st_ino: stat.st_size for stat in file_stats}.values()
    )


def test_outputs_are_consistent_after_crash_and_rerun(odd, output, crash_in):
    worker = Worker(odd, output)
    deliveries_df = odd["queue_deliveries"]
    with crash_in(worker_module, "write_audit"):
        worker.run(deliveries_df.where("delivery_id > 38"))
    outcomes_df = worker.run(deliveries_df)
    assert_same_rows(
        collect_rows(outcomes_df.drop("force_revalidation")),
        compute_expected_rows("submission_worker", odd.root),
    )

    validated = {
        row["delivery_id"]: row
        for row in outcomes_df.dropna(subset="violations").collect()
    }
    findings = group_by(
        worker.read("findings").collect(), lambda row: row["delivery_id"]
    )
    reports = worker.read("reports").collect()
    outbox = group_by(worker.read("outbox").collect(), lambda item: item["kind"])
    assert (
        sorted(findings)
        == sorted(row["delivery_id"] for row in reports)
        == sorted(validated)
    )
    saved_paths = {f"file:{path}" for path in Path(output, "workbooks").rglob("*.xlsx")}
    assert saved_paths == {report["path"] for report in reports} and len(
        saved_paths
    ) == len(validated)
    violation_counts = Counter(
        collect_rows(worker.read("violations").select("file_id", "dataset_type"))
    )
    assert violation_counts == +Counter(
        {row[4:6]: row["violations"] for row in validated.values()}
    )
    for report in reports:
        outcome = validated[report["delivery_id"]]
        detail_count = sum(
            finding["detail_rows"] or 0 for finding in findings[report["delivery_id"]]
        )
        admin_error_count = sum(
            row["bucket"] == "admin_errors" for row in findings[report["delivery_id"]]
        )
        assert (
            detail_count
            == detail_rows(report) + admin_error_count
            == outcome["violations"]
        )
    for kind in ("comment", "report"):
        assert sorted(int(item["source_ref"]) for item in outbox[kind]) == sorted(
            validated
        )
    for item in outbox["comment"]:
        assert validated[int(item["source_ref"])]["outcome"].upper() in item["body"]
    routes = {(item["route"], item["desk_id"]) for item in outbox["report"]}
    assert routes == {("portal", 11), ("standard", None)}

    notices = [
        (row["source_ref"], row["kind"])
        for row in outbox["gave_up"] + outbox["no_dataset"]
    ]
    assert_same_rows(
        notices, [row[:2] for row in compute_expected_rows("failure_notices", odd.root)]
    )
    assert worker.read("dead_letters").count() == len(
        compute_expected_rows("dead_letter_sink", odd.root)
    )
    audit_df = odd.spark.read.text(f"{output}/audit")
    assert audit_df.count() == len(compute_expected_rows("run_audit", odd.root))


def test_options_apply_to_every_stage(odd, table, output):
    options = Options(
        max_file_bytes=100,
        max_retries=1,
        max_detail_rows=3,
        force_validation=True,
        allowed_hosts=("share.example",),
    )
    deliveries = [
        make_delivery_row(1, body("K-3", secure_link=SHARE_URL, dataset_type="msna")),
        make_delivery_row(2, body("K-3", secure_link=SHARE_URL), dequeue_count=2),
        # K-2 has an up-to-date report, and its attachment exceeds the reduced max_file_bytes.
        make_delivery_row(3, body("K-2")),
        # K-10's dataset is on a host excluded from allowed_hosts.
        make_delivery_row(4, body("K-10")),
    ]
    worker = Worker(odd, output, options)
    outcomes = (
        worker.run(table("queue_deliveries", deliveries))
        .orderBy("delivery_id")
        .collect()
    )
    assert [row["outcome"] for row in outcomes] == [
        "failed",
        "exhausted",
        "no_dataset",
        "no_dataset",
    ]

    (report,) = worker.read("reports").collect()
    assert (
        detail_rows(report)
        == 3
        < outcomes[0]["violations"]
        == worker.read("violations").count()
    )
    assert ("Validation Summary", 2, 2, "Export Truncated") in read_report_cells(report)
    (item,) = worker.read("outbox").where("source_ref = '1'").collect()
    assert item["kind"] == "comment" and "upload limit" in item["body"]


@pytest.mark.parametrize("budget", [0, 1, 4])
def test_detail_row_limit_is_applied_in_rule_order(odd, output, budget):
    clock = "2026-07-01T00:00:00Z"
    options = Options(max_detail_rows=budget, clock=clock, validator_version="unknown")
    tables = Worker(odd, output, options).report_tables(odd["queue_deliveries"])
    expected = list(worker_reports(load_tables(odd.root), budget))
    assert any(cell[-1] == "Export Truncated" for cell in expected)
    assert_same_rows(collect_rows(tables["cells"]), expected)


def test_each_workbook_matches_stored_report_cells(odd, output):
    deliveries_df = odd["queue_deliveries"]
    Worker(odd, output).report_tables(deliveries_df)
    worker = Worker(
        odd, output, Options(max_detail_rows=5, clock="noon", spec_version="2.1")
    )
    cells_by_report = group_by(
        collect_rows(worker.report_tables(deliveries_df)["cells"]),
        lambda cell: cell[:3],
    )
    outcomes_df = worker.run(deliveries_df).drop("issue_key")
    reports = worker.read("reports").join(outcomes_df, "delivery_id").collect()
    assert reports
    for report in reports:
        stored_cells = cells_by_report[
            report["issue_key"], report["file_id"], report["dataset_type"]
        ]
        expected = [
            (sheet, row + (sheet != "read_me"), col, text)
            for *_, sheet, row, col, text in stored_cells
        ]
        non_empty_cells = (
            [cell for cell in cells if cell[-1]]
            for cells in (read_report_cells(report), expected)
        )
        assert_same_rows(*non_empty_cells)


def test_hot_key_report_writes_are_distributed_across_tasks(cluster_like, odd, output):
    rows = [
        make_delivery_row(delivery_id, body("K-4", dataset_type="msna"))
        for delivery_id in range(200)
    ]
    worker = Worker(Warehouse(cluster_like, odd.root), output)
    worker.run(cluster_like.createDataFrame(make_arrow_table("queue_deliveries", rows)))
    reports_df = worker.read("reports")
    assert reports_df.select("path").distinct().count() == len(rows)
    counts_per_task_df = reports_df.groupBy("_metadata.file_name").count()
    assert max(count for _, count in counts_per_task_df.collect()) < 0.3 * len(rows)


def test_report_storage_is_deduplicated_across_deliveries(odd, table, output):
    rows = [
        make_delivery_row(delivery_id, body("K-4", dataset_type="msna"))
        for delivery_id in range(20)
    ]
    worker = Worker(odd, output)
    worker.run(table("queue_deliveries", rows))
    (report_bytes,) = {
        report["report_bytes"] for report in worker.read("reports").collect()
    }
    assert get_workbook_storage_usage(output) == (len(rows), report_bytes)


def test_audit_log_is_complete_and_compressed(odd, table, output):
    rows = [
        make_delivery_row(delivery_id, body("K-4", dataset_type="msna"))
        for delivery_id in range(100)
    ]
    Worker(odd, output).run(table("queue_deliveries", rows))
    compressed_parts = [
        path.read_bytes() for path in Path(output, "audit").glob("part-*")
    ]
    decompressed = b"".join(map(gzip.decompress, compressed_parts))
    events = [
        (event["delivery_id"], event["stage_no"])
        for event in map(json.loads, decompressed.splitlines())
    ]
    assert sorted(events) == [
        (delivery_id, stage) for delivery_id in range(100) for stage in range(1, 8)
    ]
    assert 5 * sum(map(len, compressed_parts)) < len(decompressed)


def test_publishing_routes_by_receipt_and_is_audited_only_after_completion(
    odd, table, output, crash_in
):
    project_key = odd["service_desks"].where("desk_id = 11").first()["project_key"]
    payload = body("K-4", dataset_type="msna", project_key=project_key)
    deliveries_df = table(
        "queue_deliveries",
        [make_delivery_row(delivery_id, payload) for delivery_id in (1, 2, 3)],
    )
    schema = "delivery_id bigint, portal_up boolean, standard_up boolean"
    receipts_df = odd.spark.createDataFrame(
        [(2, False, True), (3, None, False)], schema
    )
    worker = Worker(odd, output, receipts=receipts_df)
    with crash_in(Worker, "_outbox", after_its_work=False):
        worker.run(deliveries_df)
    assert not Path(output, "audit").exists()

    worker.run(deliveries_df)
    uploads = collect_rows(
        worker.read("uploads").select("delivery_id", "route", "portal_refused")
    )
    assert_same_rows(
        uploads, [(1, "portal", False), (2, "standard", True), (3, "failed", True)]
    )
    outbox_counts = Counter(collect_rows(worker.read("outbox").select("kind", "route")))
    assert outbox_counts == {
        ("comment", None): 3,
        ("report", "portal"): 1,
        ("report", "standard"): 1,
    }
    durations = collect_rows(worker.durations())
    assert len(durations) == 3 and all(
        0 < validation < total for _, validation, total in durations
    )


def test_stream_does_not_retrigger_tickets_or_duplicate_rows(
    odd, tmp_path, output, crash_in
):
    worker = Worker(odd, output)
    stream = LandingZone(
        odd.spark,
        tmp_path,
        "queue_deliveries",
        lambda source: start_worker(source, worker),
    )
    payload = body("K-4", dataset_type="msna")
    forced_payload = body("K-4", dataset_type="msna", force_revalidation=True)
    first_rows = [
        make_delivery_row(5, payload),
        make_delivery_row(6, payload),
        make_delivery_row(7, body("K-3"), "lacking"),
    ]
    with crash_in(Worker, "process"):
        stream.land(first_rows)
    late_rows = [
        make_delivery_row(1, payload),
        make_delivery_row(2, forced_payload),
        make_delivery_row(3, body("K-3"), "lacking"),
    ]
    stream.land([*first_rows, *late_rows])

    outcomes_df = worker.read("outcomes").select("delivery_id", "outcome")
    first_outcomes = [(5, "passed"), (6, "skipped"), (7, "no_dataset")]
    late_outcomes = [(1, "skipped"), (2, "passed"), (3, "no_dataset")]
    assert_same_rows(collect_rows(outcomes_df), first_outcomes + late_outcomes)
    assert_same_rows(
        collect_rows(worker.read("reports").select("delivery_id")), [(5,), (2,)]
    )
    published = [(kind, ref) for kind in ("comment", "report") for ref in ("5", "2")]
    outbox_df = worker.read("outbox").select("kind", "source_ref")
    assert_same_rows(collect_rows(outbox_df), [*published, ("no_dataset", "lacking")])
    assert worker.read("findings").count() == 2 * 6


def test_findings_match_their_violations_across_batches(odd, table, output):
    empty_log_warehouse = odd.with_tables(cleaning_log=table("cleaning_log", []))
    for batch, warehouse in enumerate([odd, odd, empty_log_warehouse]):
        payload = body("K-3", secure_link=SHARE_URL, dataset_type="msna")
        worker = Worker(warehouse, output, batch=batch)
        worker.run(table("queue_deliveries", [make_delivery_row(batch, payload)]))
    violations = worker.read("violations").collect()
    assert {row["batch"] for row in violations} == {0, 2}
    findings = worker.read("findings").dropna(subset="detail_rows").collect()
    assert {finding["delivery_id"] for finding in findings} == {0, 1, 2}
    for finding in findings:
        join_keys = [
            col
            for col in ("validation_id", "rule", "sheet_name", "column_name")
            if finding[col]
        ]
        matched_rows = [
            row
            for row in violations
            if all(row[key] == finding[key] for key in join_keys)
        ]
        assert len(matched_rows) == finding["detail_rows"]


def test_out_of_memory_postpones_validation_for_retry(
    odd, table, output, short_of_memory
):
    file_row = (
        1,
        SHARE_URL,
        "f",
        "K-3",
        "msna",
        at(),
        9,
        build_workbook_from_rows({"heavy": [["a"]]}),
    )
    worker = Worker(
        odd.with_tables(dataset_files=table("dataset_files", [file_row])), output
    )
    with short_of_memory():
        worker.run(
            table(
                "queue_deliveries",
                [make_delivery_row(1, body("K-3", secure_link=SHARE_URL))],
            )
        )
    outcomes_df = worker.run(table("queue_deliveries", []))
    assert collect_rows(outcomes_df.select("outcome", "retry")) == [("postponed", True)]
    assert all(
        worker.read(table_name).isEmpty()
        for table_name in ("findings", "violations", "outbox")
    )
    errors_df = odd.spark.read.json(f"{output}/audit").where("level != 'INFO'")
    assert collect_rows(errors_df.select("stage", "error_type")) == [
        ("validate", "MemoryError")
    ]
