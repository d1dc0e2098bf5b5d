"""Tests for storage deduplication of identical files, such as the worker's report copies."""

import errno
import importlib.util
import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs

from sheetwarden.plans.worker import Worker
from sheetwarden.sources import files
from tests.odd_tables import SHARE_URL, body
from tests.test_worker import make_delivery_row, get_workbook_storage_usage


def test_rejected_uploads_and_reruns_use_no_extra_disk_space(
    odd, table, output, crash_in
):
    payload = body("K-3", secure_link=SHARE_URL, dataset_type="msna")
    deliveries = table(
        "queue_deliveries", [make_delivery_row(i, payload) for i in range(6)]
    )
    receipts = odd.spark.range(6).selectExpr(
        "id AS delivery_id", "false AS portal_up", "id < 3 AS standard_up"
    )
    worker = Worker(odd, output, receipts=receipts)
    with crash_in(Worker, "_route", after_its_work=False):
        worker.run(deliveries)
    worker.run(deliveries)
    assert worker.read("uploads").where("route = 'standard'").count() == 3
    assert get_workbook_storage_usage(output) == (
        6,
        worker.read("reports").first()["report_bytes"],
    )


def test_links_to_a_new_copy_when_hard_link_limit_is_reached(tmp_path, monkeypatch):
    original_link = os.link

    def link_with_limit(source, target):
        if os.stat(source).st_nlink >= 4:
            raise OSError(errno.EMLINK, "made-up limit on links")
        original_link(source, target)

    monkeypatch.setattr(os, "link", link_with_limit)
    paths = [tmp_path / "workbooks" / f"{i}.xlsx" for i in range(12)]
    paths[0].parent.mkdir()
    paths[0].write_bytes(b"report")
    uris = [f"file:{path}" for path in paths]
    (copied_uris,) = files._copy_batches([(pa.array(uris[:1] * 12), pa.array(uris))])
    assert copied_uris.to_pylist() == uris and set(map(Path.read_bytes, paths)) == {
        b"report"
    }
    assert get_workbook_storage_usage(tmp_path) == (12, 3 * len(b"report"))


@pytest.fixture(params=["remote", "local"])
def without_links(request, tmp_path, monkeypatch):
    """Return a patched `files` module and a file system that lacks or rejects hard links."""

    def reject_link(source, target):
        raise OSError(errno.EPERM, "made-up refusal of links")

    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    if request.param == "remote":
        filesystem = fs.SubTreeFileSystem("store", filesystem)
    else:
        monkeypatch.setattr(os, "link", reject_link)
    # Patch a copy of the module, because concurrent queries serialize the real one for their tasks.
    module = importlib.util.module_from_spec(files.__spec__)
    files.__spec__.loader.exec_module(module)
    module._locate = lambda uri, connections: (filesystem, uri.removeprefix("store:/"))
    return module, filesystem


def test_copies_without_hard_links_share_one_file_that_survives_source_overwrite(
    without_links, tmp_path
):
    module, filesystem = without_links
    uris = [f"store:/workbooks/{i}.xlsx" for i in range(40)]

    def copy_to(targets):
        (copied_uris,) = module._copy_batches(
            [(pa.array(uris[:1] * len(targets)), pa.array(targets))]
        )
        return [uri.removeprefix("store:/") for uri in copied_uris.to_pylist()]

    module._save(filesystem, "workbooks/0.xlsx", pa.py_buffer(b"report"))
    source_path, *copy_paths = copy_to(uris[:20]) + copy_to(uris[20:])
    assert source_path == "workbooks/0.xlsx" and len(copy_paths) == 39
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        b"report"
    ] * 2

    module._save(filesystem, source_path, pa.py_buffer(b"renewed"))
    assert [module._load(filesystem, path) for path in copy_to(uris[1:2])] == [
        b"renewed"
    ]
    assert {module._load(filesystem, path) for path in copy_paths} == {b"report"}
