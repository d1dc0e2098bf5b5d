"""Tests for external validators that raise, hang or crash. All failures are simulated."""

import asyncio
import functools
import itertools
import os
import subprocess
import time
from pathlib import Path

import pytest

from sheetwarden import Options
from sheetwarden.operators.responses import parse_runs
from sheetwarden.operators.validators import unreliable
from sheetwarden.plans.outside_validation import run_external_validation
from sheetwarden.plans.retries import RetryJob
from sheetwarden.sources.isolation import call_isolated, call_many_isolated
from tests.comparing import assert_same_rows, collect_rows
from tests.handmade_xlsx import build_workbook_from_rows
from tests.odd_tables import at, body

OPTIONS = Options(call_seconds=3, max_retries=2)
WORKBOOKS = {
    "hangs": b"",
    "dies": b"no archive",
    "small": build_workbook_from_rows({"s": [["a"]] * 2}),
    "medium": build_workbook_from_rows({"s": [["a"]] * 6}),
    "large": build_workbook_from_rows({"s": [["a"]] * 11}),
}


@pytest.fixture
def submitted(odd, table):
    """Return a warehouse with one message per workbook, named after it and delivered twice."""
    links = {name: f"https://share.example/{name}" for name in WORKBOOKS}
    files = [
        (file_id, links[name], name, "K-3", None, at(), 9, WORKBOOKS[name])
        for file_id, name in enumerate(links)
    ]
    deliveries = [
        (delivery_id, name, at(), at(), 1, body("K-3", secure_link=links[name]), None)
        for delivery_id, name in enumerate([*links, *links])
    ]
    return odd.with_tables(
        dataset_files=table("dataset_files", files),
        queue_deliveries=table("queue_deliveries", deliveries),
    )


@pytest.fixture
def in_a_task(spark):
    def run_in_task(func, timeout_seconds=60):
        rdd = spark.sparkContext.parallelize([timeout_seconds], 1)
        return rdd.map(lambda timeout: tuple(call_isolated(func, timeout))).collect()[0]

    return run_in_task


@pytest.mark.parametrize("error", [MemoryError, SystemExit, asyncio.CancelledError])
def test_isolated_call_reports_any_exception(in_a_task, error):
    def fail():
        raise error("made up")

    assert in_a_task(fail)[:4] == ("raised", None, error.__name__, "made up")


def test_isolated_call_returns_large_responses_and_detects_abrupt_exits(in_a_task):
    assert in_a_task(lambda: "é" * 3_000_000)[:2] == ("responded", "é" * 3_000_000)
    assert in_a_task(lambda: "\ud800")[:3] == ("raised", None, "UnicodeEncodeError")
    outcome, _, _, message, _ = in_a_task(lambda: os._exit(7))
    assert outcome == "killed" and message.endswith("code 7")


def test_timeout_kills_the_call_and_its_child_processes(in_a_task, tmp_path):
    def hang():
        child = subprocess.Popen(["sleep", "60"])
        (tmp_path / "pids").write_text(f"{os.getpid()} {child.pid}")
        time.sleep(60)

    outcome, *_, duration_ms = in_a_task(hang, timeout_seconds=2)
    assert outcome == "timed_out" and 2000 <= duration_ms < 30_000
    for pid in (tmp_path / "pids").read_text().split():
        cmdline_path = Path("/proc", pid, "cmdline")
        assert not (cmdline_path.exists() and cmdline_path.read_bytes())


def test_idle_calls_time_out_concurrently(spark):
    def run_hanging_calls(count):
        start_time = time.monotonic()
        requests = [(i, lambda: time.sleep(60), 0) for i in range(count)]
        calls = dict(
            call_many_isolated([*requests, ("last", lambda: "fine", 0)], 3, max_open=16)
        )
        return {
            label: tuple(call) for label, call in calls.items()
        }, time.monotonic() - start_time

    calls, elapsed_seconds = (
        spark.sparkContext.parallelize([10], 1).map(run_hanging_calls).first()
    )
    assert calls.pop("last")[:2] == ("responded", "fine") and sorted(calls) == list(
        range(10)
    )
    assert all(
        outcome == "timed_out" and ms >= 3000 for outcome, *_, ms in calls.values()
    )
    assert elapsed_seconds < 15


def test_calls_with_cpu_bound_subprocesses_never_overlap(spark):
    def run_busy_loop():
        start_time = time.monotonic()
        subprocess.run(
            ["timeout", "--foreground", "1", "sh", "-c", "while :; do :; done"]
        )
        return f"{start_time} {time.monotonic()}"

    def measure_intervals(count):
        calls = call_many_isolated(
            [(i, run_busy_loop, 0) for i in range(count)], 20, max_open=100
        )
        return [tuple(map(float, call.response.split())) for _, call in calls]

    intervals = spark.sparkContext.parallelize([3], 1).map(measure_intervals).first()
    assert len(intervals) == 3 and all(
        prev[1] < curr[0] for prev, curr in itertools.pairwise(intervals)
    )


def test_validator_failure_affects_only_deliveries_of_the_same_file(submitted, output):
    validator = functools.partial(unreliable, max_cells=10)
    result = run_external_validation(submitted, validator, output, OPTIONS).orderBy(
        "delivery_id"
    )
    outcomes = [row["error_type"] or row["outcome"] for row in result.collect()]
    assert (
        outcomes
        == ["TimeoutError", "ProcessDied", "failed", "passed", "MemoryError"] * 2
    )


def test_attempt_counts_survive_restarts_and_exhausted_retries_dead_letter_once(
    submitted, output, crash_in
):
    validators = [functools.partial(unreliable, max_cells=limit) for limit in (5, 10)]
    job = RetryJob(submitted, validators, output, OPTIONS)
    deliveries = submitted["queue_deliveries"]
    with crash_in(RetryJob, "_attempt"):
        job.run(deliveries)
    with crash_in(RetryJob, "_settle"):
        job.run(deliveries)

    def spy_validator(workbook, dataset_type):
        Path(output, "called").touch()

    attempts = RetryJob(submitted, [spy_validator], output, OPTIONS).run(deliveries)
    assert not Path(output, "called").exists()
    failures = {"hangs": "timed_out", "dies": "killed", "large": "raised"}
    assert_same_rows(
        collect_rows(attempts.select("message_id", "attempt_no", "outcome", "status")),
        [
            ("small", 1, "failed", "done"),
            ("medium", 1, "raised", "retry"),
            ("medium", 2, "passed", "done"),
            *((name, 1, outcome, "retry") for name, outcome in failures.items()),
            *((name, 2, outcome, "dead") for name, outcome in failures.items()),
        ],
    )
    assert attempts.where("(duration_ms >= 3000) != (outcome = 'timed_out')").isEmpty()

    dead_letters = job.read("dead_letters").select(
        "original_message_id", "payload.secure_link"
    )
    assert_same_rows(
        collect_rows(dead_letters),
        [(name, f"https://share.example/{name}") for name in failures],
    )
    notifications = job.read("outbox").where("body LIKE '%failed after 2 attempts%'")
    assert_same_rows(
        [row[:2] for row in collect_rows(notifications)],
        [("gave_up", name) for name in failures],
    )
    responses = submitted.with_tables(validator_responses=f"{output}/responses")[
        "validator_responses"
    ]
    assert (
        collect_rows(parse_runs(responses, graded=True).select("parse_tier"))
        == [("strict",)] * 2
    )


def test_memory_limit_applies_per_call_and_increases_on_retry(submitted, output):
    allocation_bytes = {WORKBOOKS["medium"]: 150 << 20, WORKBOOKS["large"]: 400 << 20}

    def allocate_memory(workbook, dataset_type):
        bytearray(allocation_bytes.get(workbook.read(), 0))
        return {"success": True}

    options = Options(call_bytes=100 << 20, max_retries=2)
    attempts = RetryJob(submitted, [allocate_memory], output, options).run(
        submitted["queue_deliveries"]
    )
    expected = [
        *((name, 1, None, "done") for name in ("hangs", "dies", "small")),
        ("medium", 1, "MemoryError", "retry"),
        ("medium", 2, None, "done"),
        ("large", 1, "MemoryError", "retry"),
        ("large", 2, "MemoryError", "dead"),
    ]
    actual = attempts.select("message_id", "attempt_no", "error_type", "status")
    assert_same_rows(collect_rows(actual), expected)
