"""Tests for streaming queries with late data, duplicates, crashes and restarts."""

import functools

import pytest
from pyspark.sql import functions as F

from sheetwarden import Warehouse
from sheetwarden.analytics.service import sessionize_bursts
from sheetwarden.sources.keyed import KeyedTable
from sheetwarden.sources.queue import enqueue, read_queue
from sheetwarden.streaming import intake, monitors, unique_keys
from sheetwarden.streaming.progress import read_batch_log, logging_batches
from sheetwarden.streaming.runner import replay_table
from tests.comparing import assert_same_rows, list_data_files, collect_rows
from tests.landing import LandingZone
from tests.odd_tables import at, body, dataset_files


@pytest.fixture
def landing(spark, tmp_path, output):
    return lambda table, start_query: LandingZone(
        spark, tmp_path, table, lambda df: start_query(df, output)
    )


def test_batch_replay_is_idempotent(spark, landing, output, crash_in):
    def make_attempt(attempt_no, succeeded=False):
        return attempt_no, "m", at(), at(attempt_no), attempt_no, None, succeeded

    def read_ledger():
        ledger_df = monitors.get_ledger_table(spark, output).current()
        return collect_rows(ledger_df.select("deliveries", "status"))

    stream = landing("queue_deliveries", monitors.start_ledger)
    stream.land([make_attempt(2)])
    with crash_in(KeyedTable, "upsert"):
        stream.land([make_attempt(2), make_attempt(3)])
    stream.resume()
    assert read_ledger() == [(2, "retry")]
    stream.land([make_attempt(3), make_attempt(4)])
    assert read_ledger() == [(3, "dead")]
    stream.land([make_attempt(1, succeeded=True)])
    assert read_ledger() == [(4, "done")]
    assert spark.read.parquet(f"{output}/ledger").count() == 1


def test_each_batch_logs_input_rows_and_state_size(spark, tmp_path, output):
    session = spark.newSession()
    start_query = functools.partial(monitors.start_ledger, output=output)
    stream = LandingZone(session, tmp_path, "queue_deliveries", start_query)
    with logging_batches(session, output):
        for delivery_ids in ([1, 2, 2], [2, 3]):
            stream.land(
                [
                    (delivery_id, "m", at(), at(), 1, None, False)
                    for delivery_id in delivery_ids
                ]
            )
        stream.resume()
    batch_log = read_batch_log(session, output).where(
        "state_bytes > 0 AND duration_ms > 0"
    )
    counts = collect_rows(batch_log.select("batch_id", "input_rows", "state_rows"))
    assert_same_rows(counts, [(0, 3, 2 + 1), (1, 2, 3 + 1)])


def test_late_request_merges_two_bursts(spark, landing, output):
    stream = landing("webhook_requests", monitors.start_request_periods)

    def ingest_and_sessionize(*minutes):
        stream.land([(minute, at(minute), True, body("K-1")) for minute in minutes])
        bursts = sessionize_bursts(
            monitors.get_request_periods_table(spark, output).current()
        )
        return sorted(collect_rows(bursts.select("started_at", "ended_at", "requests")))

    assert ingest_and_sessionize(0, 1, 11, 12, 9000) == [
        (at(0), at(1), 2),
        (at(11), at(12), 2),
    ]
    assert ingest_and_sessionize(6) == [(at(0), at(12), 5)]


def test_rows_are_buffered_until_their_header_arrives(odd, landing, output, crash_in):
    stream = landing(
        "sheet_rows", lambda df, path: unique_keys.start_key_extraction(df, odd, path)
    )

    def find_duplicate_keys():
        unique_keys.start_key_counting(odd.spark, output).awaitTermination()
        duplicates = unique_keys.get_duplicate_keys_table(odd.spark, output).current()
        return [row[2:] for row in collect_rows(duplicates)]

    header = (1, "cleaned", 1, ["other", "UUID"])
    stream.land([(1, "cleaned", 5, ["x", "a"]), (1, "cleaned", 7, ["y", " a"])])
    assert find_duplicate_keys() == []
    with crash_in(unique_keys, "append"):
        stream.land([header])
    stream.resume()
    assert find_duplicate_keys() == [("a", 2, 5, 7)]
    stream.land([header, (1, "cleaned", 5, ["x", "a"]), (1, "cleaned", 2, ["x", "a"])])
    assert find_duplicate_keys() == [("a", 3, 2, 7)]


def test_intake_writes_rejected_requests_separately(spark, landing, output):
    stream = landing("webhook_requests", intake.start_intake)
    stream.land([(1, at(), True, body("K-1")), (2, at(), None, body("K-1"))])
    stream.land([(3, at(-99), True, body("K-1")), (4, at(), False, "{")])
    stream.resume()
    queue = read_queue(spark, f"{output}/queue")
    assert_same_rows(collect_rows(queue.select("request_id")), [(1,), (3,)])
    rejected_df = spark.read.json(f"{output}/refusals").select(
        "request_id", "status_code"
    )
    assert_same_rows(collect_rows(rejected_df), [(2, 401), (4, 422)])
    with pytest.raises(ValueError, match="a stream writes"):
        enqueue(queue, f"{output}/queue")


def test_unreadable_workbooks_are_quarantined_on_ingest(spark, landing, output):
    landing("dataset_files", intake.start_workbook_ingest).land(dataset_files())
    quarantined = collect_rows(intake.read_quarantined_workbooks(spark, output))
    assert sorted(file_id for file_id, reason in quarantined if reason) == [
        22,
        23,
        24,
        26,
    ]


def test_replay_sets_state_partitions_in_an_isolated_session(cluster_like, odd):
    def check_session_conf(df):
        get_conf = df.sparkSession.conf.get
        assert get_conf("spark.sql.shuffle.partitions") == "2"
        assert "RocksDB" in get_conf("spark.sql.streaming.stateStore.providerClass")
        assert cluster_like.conf.get("spark.sql.shuffle.partitions") == "8"
        return []

    replay_table(
        Warehouse(cluster_like, odd.root),
        "service_logs",
        check_session_conf,
        state_partitions=2,
    )


def test_key_extraction_retains_only_pending_rows(odd, landing, output):
    stream = landing(
        "sheet_rows", lambda df, path: unique_keys.start_key_extraction(df, odd, path)
    )
    for batch in range(5):
        stream.land(
            [(1, f"tab {batch}", 1, ["uuid"]), (1, f"tab {batch + 1}", 2, ["a"])]
        )
        pending_df = odd.spark.read.parquet(f"{output}/parked_rows")
        assert collect_rows(pending_df.select("sheet_name")) == [(f"tab {batch + 1}",)]
    files = list_data_files(f"{output}/headers")
    assert len(files) == len({file.parent for file in files})
    assert odd.spark.read.parquet(f"{output}/headers").dropna().count() == 5


def test_key_extraction_joins_each_batch_to_headers_once(
    odd, landing, output, monkeypatch
):
    joined_row_count = odd.spark.sparkContext.accumulator(0)
    original_lookup = unique_keys.lookup_by_block

    def count_row(sheet_name):
        joined_row_count.add(int(sheet_name == "counted"))
        return True

    counting_filter = F.udf(count_row, "boolean").asNondeterministic()("sheet_name")
    monkeypatch.setattr(
        unique_keys,
        "lookup_by_block",
        lambda *args: original_lookup(*args).where(counting_filter),
    )
    stream = landing(
        "sheet_rows", lambda df, path: unique_keys.start_key_extraction(df, odd, path)
    )
    stream.land([(1, "counted", row_no, ["a"]) for row_no in (2, 3, 3)])
    assert joined_row_count.value == 3
    pending_df = odd.spark.read.parquet(f"{output}/parked_rows").select(
        "row_no", F.col("cells")[0]
    )
    assert sorted(collect_rows(pending_df)) == [(2, "a"), (3, "a")]
