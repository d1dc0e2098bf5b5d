"""Tests that tables updated in place store only current rows and lose no data in a crash."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sheetwarden.plans.promotion import Promotion
from sheetwarden.sources import partitioned
from sheetwarden.sources.keyed import KeyedTable, TableFamily
from sheetwarden.sources.partitioned import PartitionedTables
from tests import odd_tables
from tests.comparing import assert_same_rows, list_data_files, collect_rows


@pytest.fixture
def numbers(spark):
    return lambda start, stop, value: spark.range(start, stop, 1, 1).withColumn(
        "value", F.lit(value)
    )


def test_repeated_upserts_leave_no_stale_files_or_rows(spark, numbers, output):
    table = KeyedTable(spark, output, "counts", ["id"], buckets=4)
    for batch in range(8):
        table.upsert(numbers(0, 50, batch))
        assert len(list_data_files(output)) == len(table.current().inputFiles()) == 4
    parquet_df = spark.read.parquet(f"{output}/counts").select("id", "value")
    assert_same_rows(collect_rows(parquet_df), [(key, 7) for key in range(50)])


def test_upsert_and_lookup_access_only_matching_buckets(spark, numbers, output):
    KeyedTable(spark, output, "counts", ["id"], buckets=4).upsert(numbers(0, 50, 0))
    table = KeyedTable(spark, output, "counts", ["id"], buckets=9)
    files_before = list_data_files(output)
    table.upsert(numbers(0, 0, 1))
    assert list_data_files(output) == files_before
    table.upsert(numbers(7, 8, 1).withColumn("id", F.col("id").cast("int")))
    assert (
        len(list_data_files(output) - files_before)
        == len(files_before - list_data_files(output))
        == 1
    )
    matched_df = table.rows_for(numbers(7, 8, None))
    assert collect_rows(matched_df) == [(7, 1)] and len(matched_df.inputFiles()) == 1


@pytest.mark.parametrize(
    ("owner", "step", "after_its_work", "takes_effect"),
    [
        (partitioned._PartitionedFolder, "overwrite", True, False),
        (PartitionedTables, "_apply", False, True),
        (partitioned._PartitionedFolder, "_empty", False, True),
        (PartitionedTables, "_apply", True, True),
    ],
)
def test_replace_is_atomic_on_crash(
    spark, numbers, output, crash_in, owner, step, after_its_work, takes_effect
):
    family = TableFamily(spark, output, "heads", ["id"], buckets=4)
    family.replace(heads=numbers(0, 20, 0), parts=numbers(0, 20, 0))
    with crash_in(owner, step, after_its_work):
        family.replace(heads=numbers(1, 20, 1), parts=numbers(1, 2, 1))
    expected = [(0, 0), (1, 1)] if takes_effect else [(key, 0) for key in range(20)]
    assert_same_rows(collect_rows(family["parts"]), expected)
    assert family["heads"].where("value = 1").count() == 19 * takes_effect

    family.replace(heads=numbers(99, 100, 2), parts=numbers(99, 100, 2))
    parquet_df = spark.read.parquet(f"{output}/parts").select("id", "value")
    assert_same_rows(collect_rows(parquet_df), [*expected, (99, 2)])
    assert not list_data_files(f"{output}/_heads")


def test_staged_data_of_killed_run_is_applied_and_reported_but_not_deleted(
    spark, numbers, output, crash_in, caplog
):
    table = KeyedTable(spark, output, "counts", ["id"], buckets=2)
    tables = PartitionedTables(spark, output, "counts")
    table.upsert(numbers(0, 30, 0))
    with crash_in(PartitionedTables, "_apply", after_its_work=False):
        table.upsert(numbers(0, 30, 1))
    # Simulate a restart: the next run does not own this run's staging folders.
    stage = partitioned._owned_staging_folders.pop(tables._record()["stage"])
    staging_root = f"{output}/_counts"
    staged_files = list_data_files(staging_root)
    assert staged_files and not tables.leftovers()

    table.upsert(numbers(0, 1, 2))
    parquet_df = spark.read.parquet(f"{output}/counts").select("id", "value")
    assert_same_rows(
        collect_rows(parquet_df), [(key, 1 if key else 2) for key in range(30)]
    )
    assert (tables.leftovers(), list_data_files(staging_root)) == (
        [stage.uri],
        staged_files,
    )
    assert stage.name in caplog.text


def test_recovers_partitions_lost_during_overwrite(spark, numbers, output, crash_in):
    table = KeyedTable(spark, output, "counts", ["id"], buckets=2)
    table.upsert(numbers(0, 30, 0))
    with crash_in(PartitionedTables, "_apply", after_its_work=False):
        table.upsert(numbers(10, 30, 1))
    # Truncate the files to simulate a machine failing mid-write.
    for file in [
        *list_data_files(f"{output}/counts"),
        Path(output, "_counts", "applied.json"),
    ]:
        file.write_bytes(b"")
    table.upsert(numbers(0, 0, 2))
    parquet_df = spark.read.parquet(f"{output}/counts").select("id", "value")
    assert_same_rows(
        collect_rows(parquet_df), [(key, int(key >= 10)) for key in range(30)]
    )


def test_failed_first_write_commits_nothing(spark, numbers, output, crash_in):
    table = KeyedTable(spark, output, "counts", ["id"], buckets=4)
    with crash_in(partitioned._PartitionedFolder, "overwrite"):
        table.upsert(numbers(0, 30, 0))
    assert not table.exists()
    table.upsert(numbers(5, 6, 1))
    assert collect_rows(table.current()) == [(5, 1)]


def test_orphan_rows_cannot_overwrite_other_keys(spark, numbers, output):
    family = TableFamily(spark, output, "heads", ["id"], buckets=4)
    family.replace(heads=numbers(0, 20, 0), parts=numbers(0, 20, 0))
    with pytest.raises(ValueError, match="unnamed partitions"):
        family.replace(heads=numbers(0, 1, 1), parts=numbers(0, 10, 1))
    assert_same_rows(collect_rows(family["parts"]), [(key, 0) for key in range(20)])


def test_folder_with_unmanaged_data_is_never_overwritten(spark, numbers, output):
    numbers(0, 5, 0).write.parquet(f"{output}/counts/key_bucket=0")
    files_before = list_data_files(output)
    for _ in range(2):
        with pytest.raises(FileExistsError, match="other data"):
            KeyedTable(spark, output, "counts", ["id"]).upsert(numbers(0, 50, 1))
    assert list_data_files(output) == files_before


def test_promoted_tables_store_only_current_versions(odd, table, output):
    edge_case_names = ["uuid", "row_no", "row_no_", "file_id", "key_bucket", "a.`b`"]
    columns = [(name, "text", False, None) for name in edge_case_names]
    specs = [
        (n, dataset_type, "clean_data", ["s"], True, "uuid", None, columns)
        for n, dataset_type in enumerate("ab")
    ]
    files = [
        (n, f"t/{n}", "f", "K-1", dataset_type, odd_tables.at(n), 9, None)
        for n, dataset_type in enumerate("aab")
    ]
    sheets = {
        n: {"s": [edge_case_names, [f"{name} {n}" for name in edge_case_names]]}
        for n in range(3)
    }
    warehouse = odd.with_tables(
        dataset_specs=table("dataset_specs", specs),
        dataset_files=table("dataset_files", files),
        sheet_rows=table("sheet_rows", odd_tables.sheet_rows(sheets)),
    )
    promotion = Promotion(warehouse, output)
    for file_id, name in enumerate(
        ["a_clean_data_0", "a_clean_data_0", "b_clean_data_1"]
    ):
        promotion.load(warehouse["dataset_files"].where(F.col("file_id") == file_id))
        (stored_row,) = (
            odd.spark.read.parquet(f"{output}/{name}").drop("key_bucket").collect()
        )
        assert tuple(stored_row) == ("K-1", file_id, 2, *sheets[file_id]["s"][1])
    assert odd.spark.read.parquet(f"{output}/a_clean_data_0").isEmpty()
    assert sorted(
        row["column_name"] for row in promotion.profile().collect()
    ) == sorted(edge_case_names)


def test_nothing_is_promoted_without_specs(odd, table, output):
    promotion = Promotion(
        odd.with_tables(dataset_specs=table("dataset_specs", [])), output
    )
    promotion.load(odd["dataset_files"])
    assert promotion.profile().isEmpty()
    assert promotion.held_back.current().count() == odd["dataset_files"].count()
