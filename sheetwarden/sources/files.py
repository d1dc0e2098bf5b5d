"""Executor-side reads and writes of whole files on shared storage.

Reads use a manifest of paths instead of a directory listing, so the number of files is not
limited by one machine's memory, and files filtered out of the manifest are never opened.
"""

from __future__ import annotations

import errno
import hashlib
import os
import posixpath
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sheetwarden.sources.folders import Folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_SUBFOLDERS = 256
_BYTES_PER_BATCH = 16 * 1024 * 1024
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def build_workbook_path(spark: SparkSession, folder: str, file_no: str) -> Column:
    """Build a workbook path from the `file_no` column. The path contains no user-supplied text."""
    subfolder = F.pmod(file_no, F.lit(_NUM_SUBFOLDERS))
    return F.format_string(
        "%s/%02x/%d.xlsx", F.lit(Folder(spark, folder).uri), subfolder, file_no
    )


def save_file(
    path: Column | str,
    content: Column | str,
    encode: Callable[[pa.Scalar], bytes] | None = None,
) -> Column:
    """Write `content` to each non-null `path` and return its size. Task retries rewrite the file.

    If `encode` is given, it serializes `content` to bytes at write time, one file at a time.
    """

    def as_buffer(value: pa.Scalar) -> pa.Buffer:
        return pa.py_buffer(encode(value)) if encode else value.as_buffer()

    def save_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        fs_cache: dict[str, fs.FileSystem] = {}
        for paths, contents in batches:
            sizes = [
                target_path and _save(*_locate(target_path, fs_cache), as_buffer(value))
                for target_path, value in zip(paths.to_pylist(), contents, strict=True)
            ]
            yield pa.array(sizes, pa.int64())

    return F.arrow_udf(save_batches, "bigint").asNondeterministic()(path, content)


def load_file(path: Column | str) -> Column:
    """Read the file at `path` as bytes. Returns null if the path is null."""
    return F.arrow_udf(_load_batches, "binary").asNondeterministic()(path)


def copy_file(source: Column | str, path: Column | str) -> Column:
    """Copy the file at `source` and return the copy's path, sharing storage between copies.

    If the file system supports hard links, `path` is linked to `source` and must be on the same
    file system. Otherwise, as on HDFS and object stores, all copies resolve to one content-addressed
    file next to `source`. In both cases, overwriting `source` later does not affect the copies.
    A task holds one file in memory at a time.
    """
    return F.arrow_udf(_copy_batches, "string").asNondeterministic()(source, path)


def open_folder(uri: str) -> fs.FileSystem:
    """Return a file system rooted at the given Hadoop path, for use within a task."""
    filesystem, path = _locate(uri, {})
    return fs.SubTreeFileSystem(path, filesystem)


def _load_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield file contents in chunks, since one batch of paths can reference gigabytes of data."""
    fs_cache: dict[str, fs.FileSystem] = {}
    for paths in batches:
        contents, buffered_bytes = [], 0
        for path in paths.to_pylist():
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0
            contents.append(path and _load(*_locate(path, fs_cache)))
            buffered_bytes += len(contents[-1] or b"")
        yield pa.array(contents, pa.binary())


def _copy_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    fs_cache: dict[str, fs.FileSystem] = {}
    for sources, paths in batches:
        # When a file reaches its hard link limit, make a full copy and link to that instead.
        overflow_copies: dict[str, str] = {}
        shared_copies: dict[str, str] = {}
        output_paths = []
        for source, path in zip(sources.to_pylist(), paths.to_pylist(), strict=True):
            if source != path and source not in shared_copies:
                filesystem, target_path = _locate(path, fs_cache)
                link_source = (
                    overflow_copies.get(source) or _locate(source, fs_cache)[1]
                )
                if (
                    error_code := _create_hard_link(
                        filesystem, link_source, target_path
                    )
                ) == errno.EMLINK:
                    _save(
                        filesystem,
                        target_path,
                        pa.py_buffer(_load(filesystem, link_source)),
                    )
                    overflow_copies[source] = target_path
                elif error_code:
                    shared_copies[source] = _get_or_create_shared_copy(source, fs_cache)
            output_paths.append(
                path if source == path else shared_copies.get(source, path)
            )
        yield pa.array(output_paths, paths.type)


def _create_hard_link(filesystem: fs.SubTreeFileSystem, source: str, path: str) -> int:
    """Create a hard link to `source` at `path`. Return 0 on success or the `errno` on failure."""
    if not isinstance(filesystem.base_fs, fs.LocalFileSystem):
        return errno.ENOTSUP
    source = filesystem.base_path + source
    path = filesystem.base_path + path
    if os.path.exists(path) and os.path.samefile(source, path):
        return 0
    folder = posixpath.dirname(path)
    os.makedirs(folder, exist_ok=True)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    try:
        os.link(source, temp_path)
    except OSError as exc:
        return exc.errno or errno.ENOTSUP
    os.replace(temp_path, path)
    return 0


def _get_or_create_shared_copy(source: str, fs_cache: dict[str, fs.FileSystem]) -> str:
    """Return the path of a content-addressed copy of `source`, creating it if it does not exist."""
    content = _load(*_locate(source, fs_cache))
    stem, extension = posixpath.splitext(source)
    copy_uri = f"{stem}-{hashlib.sha256(content).hexdigest()}{extension}"
    filesystem, path = _locate(copy_uri, fs_cache)
    if not filesystem.get_file_info(path).is_file:
        _save(filesystem, path, pa.py_buffer(content))
    return copy_uri


def _save(filesystem: fs.FileSystem, path: str, content: pa.Buffer) -> int:
    """Write to a hidden temp file and rename it, so a lost executor leaves no partial output."""
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
    return content.size


def _load(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as stream:
        return stream.read()


def _locate(uri: str, fs_cache: dict[str, fs.FileSystem]) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a file system, cached per task, and a path within it."""
    scheme, _, rest = uri.partition(":")
    authority, _, path = rest.removeprefix("//").partition("/")
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in fs_cache:
        filesystem, base_path = fs.FileSystem.from_uri(root)
        fs_cache[root] = fs.SubTreeFileSystem(base_path or "/", filesystem)
    return fs_cache[root], path
