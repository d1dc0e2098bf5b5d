"""Tests for idempotent and atomic table writes, and for scratch folder location and cleanup."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sheetwarden import Warehouse
from sheetwarden.sources.keyed import TableFamily
from sheetwarden.sources.sinks import (
    append,
    append_with_metrics,
    append_new,
    read_table_like,
)
from sheetwarden.sources.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_root,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(2)


def with_failing_column(df):
    return df.withColumn("value", F.raise_error("made-up failure").cast("int"))


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_append_new_adds_only_missing_keys(pairs, output, fmt):
    append_new(pairs(), output, ["key"], fmt)
    assert collect_rows(read_table_like(pairs(), output, fmt)) == []
    append_new(pairs(("a", 1), (None, 2)), output, ["key"], fmt)
    append_new(pairs(("a", 9), (None, 9), ("", None)), output, ["key"], fmt)
    assert_same_rows(
        collect_rows(read_table_like(pairs(), output, fmt)),
        [("a", 1), (None, 2), ("", None)],
    )


def test_append_with_metrics_does_not_break_model_training(spark, pairs, output):
    total = F.sum("value").alias("total")
    assert append_with_metrics(pairs(("a", 1), ("b", 2)), output, [total]) == {
        "total": 3
    }
    train_df = spark.createDataFrame([(0.0, Vectors.dense(0)), (1.0, Vectors.dense(1))])
    train_df = train_df.toDF("label", "features").coalesce(1)
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )


def test_json_tables_preserve_microseconds_and_nulls(odd, output):
    append(odd["queue_deliveries"], f"{output}/deliveries.json", "json")
    json_warehouse = Warehouse(
        odd.spark, "unused", {"queue_deliveries": f"{output}/deliveries.json"}
    )
    assert_same_rows(
        collect_rows(json_warehouse["queue_deliveries"]),
        collect_rows(odd["queue_deliveries"]),
    )


def test_config_tables_are_broadcast_only_after_a_size_check(odd):
    def has_broadcast_hint(warehouse):
        plan = warehouse["dataset_specs"]._jdf.queryExecution().analyzed().toString()
        return "broadcast" in plan

    assert has_broadcast_hint(odd)
    assert not has_broadcast_hint(
        odd.with_tables(dataset_specs=odd.scan("dataset_specs"))
    )


def test_table_family_replaces_groups_atomically(spark, pairs, output):
    family = TableFamily(spark, output, head="heads", key=["key"])
    initial_parts = [("a", 1), ("a", 2), ("b", 1), ("c", 1)]
    family.replace(
        heads=pairs(("a", 0), ("b", 0), ("c", 0)), parts=pairs(*initial_parts)
    )
    with pytest.raises(PySparkException):
        family.replace(
            heads=with_failing_column(pairs(("c", 1))), parts=pairs(("c", 7))
        )
    assert_same_rows(collect_rows(family["parts"]), initial_parts)

    family.replace(heads=pairs(("a", 1), ("b", 1)), parts=pairs(("a", 3)))
    assert_same_rows(collect_rows(family["parts"]), [("a", 3), ("c", 1)])


def test_scratch_scope_deletes_only_its_own_folders(spark, pairs):
    def to_local_path(uri):
        return Path(uri.removeprefix("file:"))

    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_file = to_local_path(materialize(pairs(("a", 1))).inputFiles()[0])
        assert scoped_file.exists() and scoped_file.is_relative_to(
            to_local_path(get_shared_root(spark))
        )
    assert not scoped_file.exists() and to_local_path(unscoped_folder).exists()


def make_stub_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_non_local_session_requires_a_checkpoint_dir():
    assert (
        get_shared_root(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:/x"})
        )
        == "hdfs:/x"
    )
    assert os.path.isdir(get_shared_root(make_stub_session("local[2]")))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_shared_root(make_stub_session(master))


def test_table_family_replaces_and_preserves_groups_with_null_keys(spark, output):
    family = TableFamily(spark, output, head="heads", key=["key"])
    for rows in ([(None, 1), (None, 2), ("a", 3)], [(None, 4)], [("b", 5)]):
        parts = spark.createDataFrame(rows, "key string, value int")
        family.replace(heads=parts.select("key").distinct(), parts=parts)
    assert_same_rows(collect_rows(family["parts"]), [(None, 4), ("a", 3), ("b", 5)])
