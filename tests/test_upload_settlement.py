"""Tests for the outbox with early, late, duplicate or missing receipts.

Each call to `land` restarts the streaming query.
"""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from sheetwarden.plans.worker import Worker
from sheetwarden.streaming import uploads
from sheetwarden.streaming.worker import read_report_stream
from tests.brute_force.common import group_by
from tests.comparing import collect_rows
from tests.odd_tables import at, body

SCHEMAS = {
    "reports": "run_id bigint, issue_key string, project_key string, report_bytes bigint",
    "receipts": "run_id bigint, route string, accepted boolean",
}


@pytest.fixture
def outbox(spark, output):
    def get_states_by_run():
        items = (
            uploads.get_settlement_tables(spark, output)["outbox"]
            .orderBy("item_no")
            .collect()
        )
        items_by_run = group_by(items, lambda item: item["run_id"])
        return {
            run_id: ", ".join(
                f"{row['item']} {row['state']}" for row in items_by_run[run_id]
            )
            for run_id in items_by_run
        }

    return get_states_by_run


@pytest.fixture
def land(odd, tmp_path, output, outbox):
    def ingest_and_settle(timeout=None, **rows_by_table):
        streams = []
        for name, schema in SCHEMAS.items():
            if name in rows_by_table or not (tmp_path / name).exists():
                batch_df = odd.spark.createDataFrame(
                    rows_by_table.get(name, []), schema
                ).coalesce(1)
                batch_df.write.parquet(str(tmp_path / name), mode="append")
            streams.append(
                odd.spark.readStream.load(str(tmp_path / name), "parquet", schema)
            )
        uploads.start_settlement(
            *streams, odd, output, patience=timeout
        ).awaitTermination()
        return outbox()

    return ingest_and_settle


def test_late_rejection_triggers_exactly_one_standard_upload(
    spark, land, output, crash_in
):
    report = (1, "K-1", "P", 9)
    rejection = (1, "portal", False)
    early_receipts = [(2, "standard", True), (2, "portal", True), (3, "portal", False)]
    assert land(reports=[report], receipts=early_receipts) == {
        1: "portal outstanding, comment waiting"
    }
    with crash_in(uploads, "append_new"):
        land(receipts=[rejection, rejection])
    assert land() == {1: "portal refused, standard outstanding, comment waiting"}
    reports = [report, (2, "K-2", "P", None)]
    receipts = [rejection, (1, "standard", True)]
    assert land(reports=reports, receipts=receipts) == {
        1: "portal refused, standard accepted, comment released",
        2: "portal accepted, comment released",
    }
    counts = sorted(collect_rows(uploads.batch_counts(spark, output)))
    assert counts == [(0, 1, 3, 1), (1, 0, 2, 1), (2, 2, 2, 0)]


def test_upload_timeouts_are_sequential_and_terminal(spark, land, outbox, output):
    land(reports=[(1, "K-1", "P", 9)], timeout=timedelta(days=1))
    assert land(reports=[(2, "K-2", None, 9)], timeout=timedelta(0)) == {
        1: "portal timed_out, standard outstanding, comment waiting",
        2: "standard outstanding, comment waiting",
    }
    uploads.time_out_uploads(spark, output, issued_before=datetime.now(UTC))
    terminal_states = {
        1: "portal timed_out, standard timed_out, comment held",
        2: "standard timed_out, comment held",
    }
    assert (
        outbox()
        == terminal_states
        == land(receipts=[(1, "portal", True), (2, "standard", True)])
    )


def test_rejection_after_worker_run_reroutes_the_report(odd, table, output, outbox):
    worker = Worker(odd, f"{output}/worker")
    receipts_dir = Path(output, "receipts")
    payload = body("K-4", dataset_type="msna", project_key="P")
    worker.run(table("queue_deliveries", [(7, "m", at(), at(), 1, payload, None)]))
    receipts_dir.mkdir()

    def run_settlement():
        receipts = odd.spark.readStream.json(str(receipts_dir), SCHEMAS["receipts"])
        uploads.start_settlement(
            read_report_stream(worker), receipts, odd, output
        ).awaitTermination()
        return outbox()

    assert run_settlement() == {7: "portal outstanding, comment waiting"}
    (receipts_dir / "late.json").write_text(
        '{"run_id": 7, "route": "portal", "accepted": false}'
    )
    assert run_settlement() == {
        7: "portal refused, standard outstanding, comment waiting"
    }
