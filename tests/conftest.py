"""Shared fixtures for the Spark session, input folders and query results."""

import functools
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from sheetwarden import Warehouse, local_session
from sheetwarden.sources import workbooks
from tests import odd_tables
from tests.comparing import QUERIES


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        overrides={
            "spark.sql.shuffle.partitions": "3",
            # Results must not depend on the time zone, so use one with DST and a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            # Each plan runs once on a small input, so the JVM's C1 compiler is the faster choice.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC"
            ),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Return input folders by name: handwritten edge cases and realistic clean and dirty data."""
    return {
        "odd": odd_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "dirty": os.path.join(os.environ["TEST_DATA_DIR"], "odd"),
        "large": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
    }


@pytest.fixture(scope="session")
def odd(spark, folders):
    return Warehouse(spark, folders["odd"])


def pytest_collection_modifyitems(items):
    """Run query result tests last, so their results are computed while the other tests run."""
    items.sort(key=lambda item: "result_of" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def results_started_early(request):
    if any("result_of" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("result_of")


@pytest.fixture(scope="session")
def result_of(request, spark, folders):
    """Provide `result_of(query, folder)`, which returns a query's result as an Arrow table.

    Queries named in test parameters are submitted up front and run concurrently.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:

        @functools.cache
        def submit(query, folder):
            return pool.submit(lambda: QUERIES[query](spark, folders[folder]).toArrow())

        for item in request.session.items:
            params = getattr(getattr(item, "callspec", None), "params", {})
            if (
                "result_of" in item.fixturenames
                and {"query", "folder"} <= params.keys()
            ):
                submit(params["query"], params["folder"])
        yield lambda query, folder: submit(query, folder).result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def table(spark):
    """Provide `table(name, rows)`, which creates a DataFrame with an input table's schema."""
    return lambda name, rows: spark.createDataFrame(
        odd_tables.make_arrow_table(name, rows)
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "job output")


@pytest.fixture
def crash_in(monkeypatch, output):
    """Provide `crash_in(target, attr_name)`, a context manager that injects a failure into a step.

    Only this test's job is affected. By default, the step completes before the error is raised.
    """

    @contextmanager
    def inject_failure(target, attr_name, after_its_work=True):
        original = getattr(target, attr_name)

        def failing_step(*args, **kwargs):
            if output not in repr([getattr(arg, "__dict__", arg) for arg in args]):
                return original(*args, **kwargs)
            if after_its_work:
                original(*args, **kwargs)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(target, attr_name, failing_step)
            with pytest.raises(
                (RuntimeError, StreamingQueryException), match="made-up crash"
            ):
                yield

    return inject_failure


@pytest.fixture
def short_of_memory(monkeypatch):
    """Provide a context manager in which reading a workbook tab named `heavy` raises MemoryError."""
    read_sheets = workbooks.read_sheets

    def read_sheets_with_oom(*args):
        for name, rows in read_sheets(*args):
            if name == "heavy":
                raise MemoryError("made-up lack of memory")
            yield name, rows

    @contextmanager
    def simulate_oom():
        with monkeypatch.context() as patch:
            patch.setattr(workbooks, "read_sheets", read_sheets_with_oom)
            yield

    return simulate_oom


@pytest.fixture
def cluster_like(spark):
    """Return a session that mimics large-table plans: no auto-broadcast, many small partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session
