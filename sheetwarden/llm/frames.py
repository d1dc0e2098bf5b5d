"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.functions.columns import as_column, struct_of
from sheetwarden.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writers: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}
_lock = threading.Lock()


def text_of(column: Column | str = "text") -> Column:
    """Normalise a text column: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(column), F.lit("")))


def document_key() -> Column:
    """Return a key that distinguishes rows with a null or duplicate `doc_id` by their text hash."""
    return struct_of(doc_id="doc_id", text_hash=F.xxhash64(text_of()))


def document_sort_key(key: Column) -> Column:
    """Return a sort key that orders a `document_key` by id (nulls last), then by text hash."""
    return struct_of(lacks_id=key["doc_id"].isNull(), key=key)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage, clean up its upstream shuffle files, and read it back.

    By default, Spark keeps shuffle files until garbage collection finds them unused, so a
    multi-step job needs disk space for all of its steps at once.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, compression="zstd")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The conf is session-wide, so the last active writer restores it."""
    with _lock:
        if not _active_writers[spark]:
            _original_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _original_settings.pop(spark))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one `key` and `text` per `document_key`. Duplicates are dropped before any shuffle."""
    return docs.select(
        document_key().alias("key"), text_of().alias("text")
    ).dropDuplicates(["key"])


def resolve_tokenizer_path(path: str) -> str:
    """Resolve a bare file name against `TOKENIZER_DIR`; return any other `path` unchanged."""
    return (
        path
        if os.path.dirname(path)
        else os.path.join(os.environ["TOKENIZER_DIR"], path)
    )
