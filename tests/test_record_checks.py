"""Tests for record-level checks: copied interview detection and bucketed record tables."""

import json
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sheetwarden import Warehouse
from sheetwarden.cli import main
from sheetwarden.operators import checks, cleaning
from sheetwarden.operators import copied_interviews as copies
from sheetwarden.operators.copied_interviews import (
    copied_interviews,
    copied_interviews_rule,
)
from sheetwarden.operators.datasets import Datasets
from sheetwarden.operators.rules import STANDARD_RULES
from sheetwarden.operators.validation import validate
from sheetwarden.plans.records import RecordTables
from sheetwarden.plans.validation import (
    open_datasets,
    run_dataset_validation,
    get_validation_tables,
)
from tests import odd_tables
from tests.brute_force.common import Tables
from tests.brute_force.datasets import check_copied_interviews
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows
from tests.odd_tables import HEADER

RECORD_RULES = [
    rule for rule in STANDARD_RULES if rule.name in ("UniqueColumn", "CleaningLog")
]


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build synthetic interviews with low-cardinality answers, so most have many near-duplicates."""
    rng = random.Random(3)

    def make_sheet(header):
        def make_cell(name):
            return (
                f"r{rng.randrange(400)}"
                if name == "uuid"
                else rng.choice("xxxxxy ") + " "
            )

        return [header, *([make_cell(name) for name in header] for _ in range(150))]

    sheets = {
        1: {
            "cleaned": make_sheet([*HEADER, "unlisted"]),
            "Clean_Data": make_sheet(HEADER[::-1]),
        },
        2: {"cleaned": make_sheet(HEADER[:4]), "raw_data": make_sheet(HEADER)},
        3: {"cleaned": make_sheet(HEADER[:1])},
    }
    folder = odd_tables.write_tables(
        tmp_path_factory.mktemp("crowded"),
        sheet_rows=odd_tables.sheet_rows(sheets),
        dataset_files=odd_tables.dataset_files()[:3],
        dataset_specs=odd_tables.dataset_specs(),
        cleaning_log=[],
    )
    return Warehouse(spark, folder)


@pytest.mark.parametrize("limits", [(0, 4), (1, 4), (2, 3), (3, 0)])
def test_near_duplicate_counts_match_pairwise_comparison(crowded, limits):
    duplicates_df = copied_interviews(
        Datasets.open(crowded).materialized(), *limits
    ).drop("dataset_type")
    expected = list(check_copied_interviews(Tables(crowded.root), *limits))
    assert len(expected) > 50
    assert_same_rows(collect_rows(duplicates_df), expected)


def test_records_that_share_only_a_few_answers_are_not_masked(odd, table, monkeypatch):
    # Synthetic interviews that all share every third answer. The last is a near-duplicate of the first.
    answers = [
        [str(row_idx) if col_idx % 3 else "x" for col_idx in range(len(HEADER) - 1)]
        for row_idx in range(40)
    ]
    answers.append([*answers[0][:-1], "other"])
    sheet = [
        HEADER,
        *([f"r{row_idx}", *cells] for row_idx, cells in enumerate(answers)),
    ]
    rows_df = table("sheet_rows", odd_tables.sheet_rows({1: {"CLEANed": sheet}}))
    masked_ids, original_masked = [], copies._masked

    def masked_spy(variants_df, *limits):
        masked_ids.extend(
            collect_rows(
                variants_df.where("sheet_name = 'CLEANed'").select("place.record_id")
            )
        )
        return original_masked(variants_df, *limits)

    monkeypatch.setattr(copies, "_masked", masked_spy)
    duplicates_df = copied_interviews(
        Datasets.open(odd.with_tables(sheet_rows=rows_df)), 2, 2
    )
    assert (
        sorted(masked_ids)
        == sorted(collect_rows(duplicates_df.select("record_id")))
        == [("r0",), ("r40",)]
    )


def test_sheet_of_near_duplicates_is_flagged_without_pairwise_comparison(odd):
    row_count = 60_000
    id_string = F.col("id").cast("string")
    answers = F.array(
        id_string, F.when(F.col("id") % 2 == 0, id_string), *map(F.lit, "abcd")
    )
    cells = F.when(F.col("id") == 1, F.lit(HEADER)).otherwise(answers)
    rows_df = odd.spark.range(1, row_count + 2).select(
        F.expr("1L"), F.lit("cleaned"), "id", cells
    )
    datasets = Datasets.open(
        odd.with_tables(sheet_rows=rows_df.toDF(*odd["sheet_rows"].columns))
    )
    validation = validate(datasets, [copied_interviews_rule(min_shared=4)])
    assert collect_rows(validation.violations.groupBy("occurrences").count()) == [
        (row_count - 1, row_count)
    ]
    run = (
        validation.runs()
        .where("file_id = 1")
        .select("success", F.to_json("findings"))
        .first()
    )
    (finding,) = json.loads(run[1])
    assert run["success"] and (finding["severity"], finding["detail_rows"]) == (
        "WARNING",
        row_count,
    )


def test_stored_records_are_checked_without_a_shuffle(
    cluster_like, odd, output, crash_in
):
    datasets = Datasets.open(Warehouse(cluster_like, odd.root)).materialized()
    with crash_in(RecordTables, "_append"):
        RecordTables(cluster_like, output, buckets=5).add(
            datasets.where(F.col("file_id") < 4)
        )
    records = RecordTables(cluster_like, output)
    assert records.holding(datasets).isEmpty()
    records.add(datasets)
    result_pairs = [
        (records.repeated_keys(), checks.repeated_keys(datasets)),
        (records.log_discrepancies(), cleaning.log_discrepancies(datasets)),
    ]
    for stored_df, direct_df in result_pairs:
        plan = get_executed_plan(stored_df)
        assert "Exchange" not in plan and "SortMergeJoin" in plan
        assert_same_rows(
            collect_rows(stored_df), collect_rows(direct_df.select(*stored_df.columns))
        )


@pytest.fixture(scope="module")
def records_folder(odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("records"))
    main(["run", "store-records", "--data", odd.root, "--output", folder])
    return folder


def test_validation_from_stored_records_matches_direct_validation(
    odd, records_folder, output
):
    path_args = [
        "--data",
        odd.root,
        "--output",
        f"{output}/stored",
        "--records",
        records_folder,
    ]
    main(["run", "validate-datasets", *path_args])
    stored_tables = get_validation_tables(odd.spark, f"{output}/stored")
    direct_tables = run_dataset_validation(odd, f"{output}/direct")
    for name in ("findings", "violations"):
        assert_same_rows(
            collect_rows(stored_tables[name]), collect_rows(direct_tables[name])
        )


def test_stored_records_are_used_instead_of_source_rows_after_column_spec_change(
    odd, records_folder
):
    specs_df = odd["dataset_specs"].withColumn(
        "column_specs", F.slice("column_specs", 1, 1)
    )
    datasets = open_datasets(
        odd.with_tables(dataset_specs=specs_df), odd["dataset_files"]
    )
    rules = RecordTables(odd.spark, records_folder).serving(datasets, RECORD_RULES)
    violations_df = validate(
        replace(datasets, rows=datasets.rows.limit(0)), rules
    ).violations
    assert violations_df.select("rule").distinct().count() == 2
    assert_same_rows(
        collect_rows(violations_df),
        collect_rows(validate(datasets, RECORD_RULES).violations),
    )


@pytest.mark.parametrize(
    ("name", "number"), [("sheet_rows", "row_no"), ("cleaning_log", "entry_id")]
)
def test_changed_dataset_is_validated_from_source_rows(
    odd, records_folder, name, number
):
    late_df = odd[name].where("file_id = 2").withColumn(number, 10**6 - F.col(number))
    assert not late_df.isEmpty()
    datasets = open_datasets(
        odd.with_tables(**{name: odd[name].union(late_df)}), odd["dataset_files"]
    )
    records = RecordTables(odd.spark, records_folder)
    records.add(datasets)
    changed_datasets = datasets.among(records.holding(datasets), inside=False)
    assert collect_rows(changed_datasets.files.select("file_id")) == [(2,)]
    violations_df = validate(
        datasets, records.serving(datasets, RECORD_RULES)
    ).violations
    assert_same_rows(
        collect_rows(violations_df),
        collect_rows(validate(datasets, RECORD_RULES).violations),
    )
