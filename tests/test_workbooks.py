"""Tests for reading and writing workbook files. All corrupt files are synthetic test data."""

import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetwarden import Options
from sheetwarden.operators.workbooks import assemble_rows, extract_rows
from sheetwarden.plans.workbooks import (
    land_workbooks,
    load_landed_workbooks,
    run_workbook_ingest,
    scan_drop_folder,
)
from sheetwarden.sources import files, workbooks
from sheetwarden.sources.xlsx import read_sheets, write_sheets
from sheetwarden.streaming.intake import read_landed_cells, start_workbook_ingest
from tests.brute_force.datasets import workbook_cells
from tests.comparing import assert_same_rows, collect_rows
from tests.handmade_xlsx import build_workbook_from_rows, build_workbook_from_xml
from tests.landing import LandingZone
from tests.odd_tables import at


def read_non_null_cells(content):
    return [
        (sheet_name, row_no, col_no, text)
        for sheet_name, rows in read_sheets(content)
        for row_no, cells in rows
        for col_no, text in enumerate(cells, 1)
        if text is not None
    ]


def filled_cells(sheet_name, rows):
    return [
        (sheet_name, row_no, col_no, text)
        for row_no, row in enumerate(rows, 1)
        for col_no, text in enumerate(row, 1)
        if text
    ]


SPECIAL_CHAR_STRINGS = st.lists(
    st.sampled_from(["_x0041", "_", "\r\n", "\0", "]]>", "&amp;", " "])
).map("".join)


@given(
    st.text(min_size=1),
    st.lists(st.lists(st.none() | st.text() | SPECIAL_CHAR_STRINGS, max_size=30)),
)
def test_arbitrary_text_round_trips(sheet_name, rows):
    assert read_non_null_cells(write_sheets([(sheet_name, rows)])) == filled_cells(
        sheet_name, rows
    )


def test_written_files_are_deterministic_and_match_reference_reader():
    rows = [[f"<{row_no}&{col_no}> " for col_no in range(60)] for row_no in range(50)]
    content = write_sheets([("a", rows), ("b", [["=1+1", None, "007"]])])
    expected = [*filled_cells("a", rows), ("b", 1, 1, "=1+1"), ("b", 1, 3, "007")]
    assert workbook_cells(content) == read_non_null_cells(content) == expected
    assert content == write_sheets([("a", rows), ("b", [["=1+1", None, "007"]])])


def test_reader_handles_implicit_cell_refs_phonetic_hints_and_uncached_formulas():
    content = build_workbook_from_xml(
        {
            "s": '<row><c t="s"><v>0</v></c><c r="D1"><f>A1</f></c><c t="e"><v>#N/A</v></c></row>'
            '<row r="5"/><row><c t="str"><v></v></c><c><v/></c></row>'
        },
        shared_strings="<si><t>東京_x000D_</t><rPh><t>とうきょう</t></rPh></si>",
    )
    assert read_non_null_cells(content) == [
        ("s", 1, 1, "東京\r"),
        ("s", 1, 5, "#N/A"),
        ("s", 6, 1, ""),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        '<row><c r="A1" t="s"><v>3</v></c></row>',
        '<row><c r="ZZZZZZ1"><v>1</v></c></row>',
        f'<row r="{"9" * 30}"><c><v>1</v></c></row>',
        "<row>",
    ],
)
def test_corrupt_last_sheet_rejects_entire_file(spark, rows):
    valid_sheets = {"first": "<row><c><v>1</v></c></row>" * 12_000}
    file_rows = [
        (1, build_workbook_from_xml(valid_sheets)),
        (2, build_workbook_from_xml({**valid_sheets, "last": rows})),
    ]
    extracted_df = extract_rows(
        spark.createDataFrame(file_rows, "file_id long, workbook binary")
    )
    counts_df = extracted_df.groupBy("file_id", "status").count()
    assert_same_rows(collect_rows(counts_df), [(1, "ok", 12_000), (2, "unreadable", 1)])


def test_large_workbook_is_decoded_once(monkeypatch):
    content = build_workbook_from_xml({"long": "<row><c><v>1</v></c></row>" * 250_000})
    opened_parts = []
    original_open = zipfile.ZipFile.open

    def spy_open(archive, part, *args, **kwargs):
        if getattr(archive.fp, "getvalue", bytes)() == content:
            opened_parts.append(part)
        return original_open(archive, part, *args, **kwargs)

    monkeypatch.setattr(zipfile.ZipFile, "open", spy_open)
    assert (
        sum(map(len, workbooks._decode_workbook(1, pa.scalar(content), 1000)))
        == 250_000 + 1
    )
    assert (
        opened_parts.count("xl/worksheets/s1.xml")
        == opened_parts.count("xl/sharedStrings.xml")
        == 1
    )


def test_task_memory_does_not_grow_with_rows_or_shared_strings(spark):
    def measure_peak_bytes(content):
        tracemalloc.start()
        arrow_baseline = pa.total_allocated_bytes()
        batches = decode(1, pa.scalar(content), 9999)
        arrow_peak = max(pa.total_allocated_bytes() - arrow_baseline for _ in batches)
        python_peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return arrow_peak + python_peak - len(content)

    decode = workbooks._decode_workbook
    row_counts = (15_000, 90_000)
    contents = [
        build_workbook_from_rows({"s": [[f"text {i}"] for i in range(n)]})
        for n in row_counts
    ]
    small_peak, large_peak = (
        spark.sparkContext.parallelize(contents, 2).map(measure_peak_bytes).collect()
    )
    assert large_peak < 1.3 * small_peak


@pytest.mark.parametrize("string_bytes", [0, 1000])
def test_shared_strings_over_memory_limit_are_resolved_by_join(odd, string_bytes):
    parts_df = workbooks.decode_workbooks(odd["dataset_files"], string_bytes)
    assert not parts_df.dropna(subset="string_nos").isEmpty()
    assert_same_rows(
        collect_rows(assemble_rows(parts_df)),
        collect_rows(extract_rows(odd["dataset_files"])),
    )


def make_workbook_files(**row_counts_by_file):
    """Build one dataset_files row per keyword argument, given as file_name={sheet_name: row_count}."""
    row_xml = "<row><c><v>1</v></c></row>"
    return [
        (
            len(file_name),
            file_name,
            file_name,
            "K-1",
            None,
            at(),
            9,
            build_workbook_from_xml(sheets),
        )
        for file_name, row_counts in row_counts_by_file.items()
        for sheets in [
            {sheet_name: row_xml * count for sheet_name, count in row_counts.items()}
        ]
    ]


def test_out_of_memory_file_is_retried_on_next_run(table, output, short_of_memory):
    files_df = table(
        "dataset_files", make_workbook_files(a={"s": 2}, bb={"s": 6000, "heavy": 1})
    )
    with short_of_memory():
        cells_df = run_workbook_ingest(files_df, output)
    assert collect_rows(cells_df.groupBy("file_id", "status").count()) == [(1, "ok", 2)]
    counts_df = (
        run_workbook_ingest(files_df, output).groupBy("file_id", "status").count()
    )
    assert_same_rows(collect_rows(counts_df), [(1, "ok", 2), (2, "ok", 6001)])


def test_stream_retries_postponed_workbook(spark, tmp_path, output, short_of_memory):
    stream = LandingZone(
        spark,
        tmp_path,
        "dataset_files",
        lambda source: start_workbook_ingest(source, output),
    )
    with short_of_memory():
        stream.land(make_workbook_files(a={"s": 2}, bb={"s": 3, "heavy": 1}))
    assert collect_rows(
        read_landed_cells(spark, output).groupBy("file_id").count()
    ) == [(1, 2)]
    stream.land(make_workbook_files(ccc={"s": 1}))
    counts_df = read_landed_cells(spark, output).groupBy("file_id").count()
    assert_same_rows(collect_rows(counts_df), [(1, 2), (2, 4), (3, 1)])
    assert spark.read.parquet(f"{output}/postponed").isEmpty()


def test_ingest_records_quarantine_reasons_and_is_idempotent(odd, output):
    first_run_rows = collect_rows(run_workbook_ingest(odd["dataset_files"], output))
    # Simulate corruption by truncating the bytes, so reprocessing a completed file would fail.
    corrupt_df = odd["dataset_files"].withColumn(
        "workbook", F.substring("workbook", 1, 9)
    )
    assert_same_rows(
        collect_rows(run_workbook_ingest(corrupt_df, output)), first_run_rows
    )
    quarantine_rows = collect_rows(
        odd.spark.read.parquet(f"{output}/quarantine").orderBy("file_id")
    )
    assert [file_id for file_id, reason in quarantine_rows if reason] == [
        22,
        23,
        24,
        26,
    ]


def test_contents_match_file_ids_when_loaded_in_small_batches(odd, output, monkeypatch):
    monkeypatch.setattr(files, "_BYTES_PER_BATCH", 1)
    loaded_df = load_landed_workbooks(
        land_workbooks(odd["dataset_files"], output)
    ).select("file_id", "workbook")
    content_by_file_id = dict(
        collect_rows(odd["dataset_files"].select(*loaded_df.columns))
    )
    oversized_or_missing = {11: None, 27: None}
    assert_same_rows(
        collect_rows(loaded_df), (content_by_file_id | oversized_or_missing).items()
    )


def test_oversized_files_are_never_opened(odd, output):
    manifest_df = land_workbooks(odd["dataset_files"], output).where("file_id = 11")
    invalid_path_df = manifest_df.replace(
        manifest_df.first()["path"], "file:/no/such/file"
    )
    assert collect_rows(
        load_landed_workbooks(invalid_path_df).select("status", "workbook")
    ) == [("oversized", None)]


def test_drop_folder_scan_enforces_max_file_size(spark, tmp_path):
    for file_name, content in {
        "fits.xlsx": b"1234",
        "big.xlsx": b"12345",
        "notes.txt": b"1",
    }.items():
        (tmp_path / file_name).write_bytes(content)
    scanned_df = scan_drop_folder(spark, str(tmp_path), Options(max_file_bytes=4))
    expected = [("fits.xlsx", "accepted", b"1234"), ("big.xlsx", "oversized", None)]
    assert_same_rows(
        collect_rows(scanned_df.select("file_name", "status", "workbook")), expected
    )
