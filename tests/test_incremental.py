"""Tests for which files are validated and which reuse stored findings."""

import functools
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sheetwarden.operators.content import compute_rules_digest
from sheetwarden.operators.copied_interviews import copied_interviews_rule
from sheetwarden.operators.rules import STANDARD_RULES, Rule
from sheetwarden.plans import incremental, validation
from sheetwarden.plans.incremental import IncrementalValidation
from sheetwarden.sources.keyed import KeyedTable
from tests.comparing import assert_same_rows, collect_rows
from tests.handmade_xlsx import build_workbook_from_rows
from tests.odd_tables import at, sheet_rows

RULES = [replace(rule, message="Incremental") for rule in STANDARD_RULES[:3]]
SHEETS = {"heavy": [["uuid", "cost"], ["a", "1"]]}


def file(file_id, dataset_type="msna", workbook=None):
    return (
        file_id,
        f"t/{file_id}",
        "f",
        f"K-{file_id}",
        dataset_type,
        at(file_id),
        9,
        workbook,
    )


@pytest.fixture
def warehouse(odd, table):
    sheets = dict.fromkeys([1, 2, 5, 7, 8, 9, 10, 11], SHEETS)
    sheets[3] = {"heavy": [["uuid", "cost", None], ["a", "1", None, None]]}
    sheets[4] = {"heavy": [["uuid", "cost"], ["a", "1 "]]}
    files = [*map(file, [1, 2, 3, 4, 7, 8, 9, 12, 13])]
    files += [file(5, "kii"), file(10, "?"), file(11, "?")]
    log_entries = [
        (1, 7, "a", "cost", "change", None, "2", None),
        (2, 8, "a", "cost", "change", None, "3", None),
        (3, 8, " a", "COST", "Change", "1", "2 ", "typo"),
        (4, 9, "a", "cost", "keep", None, "2", None),
    ]
    return odd.with_tables(
        dataset_files=table(
            "dataset_files", [*files, file(6, "msna", build_workbook_from_rows(SHEETS))]
        ),
        sheet_rows=table("sheet_rows", sheet_rows(sheets)),
        cleaning_log=table("cleaning_log", log_entries),
    )


@pytest.fixture
def judged_by(monkeypatch, warehouse):
    """`judged_by(job, load_no, file_ids)` loads the files and returns the IDs passed to the rules."""
    validated_ids = []
    original_validate = incremental.validate

    def validate_spy(datasets, rules):
        if rules[0].message == "Incremental":
            file_ids_df = datasets.files.select("file_id").union(
                datasets.rows.select("file_id")
            )
            validated_ids.extend(
                row["file_id"] for row in file_ids_df.distinct().collect()
            )
        return original_validate(datasets, rules)

    def load_files(job, load_no, file_ids):
        validated_ids.clear()
        job.load(
            warehouse["dataset_files"].where(F.col("file_id").isin(*file_ids)), load_no
        )
        return sorted(validated_ids)

    monkeypatch.setattr(incremental, "validate", validate_spy)
    return load_files


def test_validates_only_new_content(
    warehouse, output, judged_by, crash_in, short_of_memory
):
    job = IncrementalValidation(warehouse, output, rules=RULES)
    later_file_ids = range(3, 14)
    with crash_in(KeyedTable, "upsert"):
        judged_by(job, 0, [1, 2])
    assert judged_by(job, 0, [1, 2]) == []
    with short_of_memory():
        assert judged_by(job, 1, later_file_ids) == [4, 5, 7, 10, 11, 12, 13]
    assert job.files.current().where("file_id = 6").isEmpty()
    assert judged_by(job, 1, later_file_ids) == []

    reused_df = job.files.current().where("reused").select("file_id", "judged_file_id")
    assert_same_rows(collect_rows(reused_df), [(2, 1), (3, 1), (6, 1), (8, 7), (9, 1)])
    assert_same_rows(collect_rows(job.loads.current()), [(0, 1, 1), (1, 7, 4)])
    findings_df = job.findings()
    original, reused = (
        collect_rows(findings_df.where(f"file_id = {file_id}").drop("file_id"))
        for file_id in (1, 6)
    )
    assert len(original) == 2 and sorted(original) == sorted(reused)


def test_materializes_only_rows_of_new_content(warehouse, table, output, monkeypatch):
    materialized_rows = []
    original_materialize = incremental.materialize

    def materialize_spy(df):
        result_df = original_materialize(df)
        if "cells" in result_df.columns:
            materialized_rows.extend(
                collect_rows(
                    result_df.where("sheet_name = 'once'").select("file_id", "row_no")
                )
            )
        return result_df

    for module in (incremental, validation):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    rows_df = table(
        "sheet_rows", sheet_rows(dict.fromkeys([1, 2], {"once": SHEETS["heavy"]}))
    )
    job = IncrementalValidation(
        warehouse.with_tables(sheet_rows=rows_df), output, rules=RULES
    )
    job.load(warehouse["dataset_files"].where("file_id <= 2"))
    assert_same_rows(
        materialized_rows,
        collect_rows(rows_df.where("file_id = 1").select("file_id", "row_no")),
    )


def test_findings_are_not_reused_when_specs_or_rules_change(
    warehouse, output, judged_by
):
    assert judged_by(
        IncrementalValidation(warehouse, output, rules=RULES), None, [1, 5]
    ) == [1, 5]
    specs_df = warehouse["dataset_specs"]
    relaxed_specs_df = specs_df.withColumn(
        "is_required", F.expr("is_required AND dataset_type != 'msna'")
    )
    job = IncrementalValidation(
        warehouse.with_tables(dataset_specs=relaxed_specs_df), output, rules=RULES
    )
    assert judged_by(job, None, [2, 5]) == [2]
    assert collect_rows(job.files.current().where("success").select("file_id")) == [
        (2,)
    ]
    assert judged_by(
        IncrementalValidation(warehouse, output, rules=RULES[:2]), None, [3]
    ) == [3]


def test_rules_digest_depends_on_settings_and_code(odd):
    def compute_digest(check, release="1"):
        return compute_rules_digest(
            [*STANDARD_RULES, Rule("Own", check, "", by_content=True)], release
        )

    def make_length_check(limit):
        return lambda datasets: datasets.specified_cells().where(
            F.length("value") > limit
        )

    checks = [
        make_length_check(1),
        make_length_check(2),
        lambda ds: ds.files,
        lambda ds: ds.sheets,
    ]
    checks += [copied_interviews_rule(count).check for count in (1, 2)]
    assert (
        len({*map(compute_digest, checks), compute_digest(checks[0], release="2")})
        == len(checks) + 1
    )
    assert compute_digest(make_length_check(1)) == compute_digest(checks[0])
    with pytest.raises(ValueError, match="bound to a DataFrame"):
        compute_digest(functools.partial(make_length_check, odd["service_desks"]))
    with pytest.raises(ValueError, match="by_content"):
        compute_rules_digest([Rule("Own", checks[0], "")], "1")
