"""A small set of input tables in which nearly every row is an edge case.

All data is synthetic, including the link tokens and the corrupted documents.
"""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetwarden.sources.schemas import TABLE_SCHEMAS
from tests.handmade_xlsx import (
    build_archive,
    build_workbook_from_rows,
    build_workbook_from_xml,
)

SIZE_LIMIT_BYTES = 262_144_000
START_TIME = datetime(2026, 5, 3, 23, 30, tzinfo=UTC)
REPORT_PREFIX = "Validation_Report_"
SHARE_URL = "https://share.example/s/a b.xlsx?sig=made-up#top"


def at(minutes=0, **more):
    return START_TIME + timedelta(minutes=minutes, **more)


def make_arrow_table(name, rows):
    """Convert tuples to an Arrow table with input table `name`'s schema. Needs a Spark session."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir, **rows_by_table):
    """Write the named input tables as Parquet and return the directory path."""
    for name, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(name, rows), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def body(issue_key, **fields):
    return json.dumps({"issue_key": issue_key, **fields})


def inject_deep_nesting(document):
    return document.replace('"DEEP"', '{"a":' * 900 + "1" + "}" * 900)


INVALID_BODIES = [
    None,
    "",
    "null",
    "[]",
    '"K-1"',
    '{"issue_key": "K-1"',
    '{"issue_key": "K-1"} trailing',
    '{"issue_key": "K-1"}{"issue_key": "K-2"}',
    '{"issue_key": "K-1"}, "more": 1',
    "{'issue_key': 'K-1'}",
    '{"issue_key": "K-1", "extra": NaN}',
    '{"Issue_Key": "K-1"}',
    inject_deep_nesting(body("K-1", rcid="DEEP")),
    body(12),
    body(None),
    body("K-1", rcid=None),
    body("K-1", project_key=7),
    body("K-1", secure_link=False),
    *(
        body("K-1", dataset_type=value)
        for value in (None, 3, ["msna"], {"id": 1}, {"value": None})
    ),
    *(
        body("K-1", force_revalidation=value)
        for value in (None, 2, 0.5, "", " true", "1.0", [1], {})
    ),
]
VALID_BODIES = [
    body(""),
    body(" K-1"),
    body("UNKNOWN"),
    ' {\n"issue_\\u006bey" :\t"K-\\u0031" } ',
    body(
        "K-1",
        dataset_type={"id": 1, "value": " MSNA "},
        extra={"deep": [1]},
        project_key="P",
    ),
    body("K-2", secure_link=None),
    body("K-3", secure_link=""),
    body("K-3", secure_link=SHARE_URL, dataset_type="MSNA", project_key="P"),
    body("K-3", secure_link=SHARE_URL, dataset_type="\xa0", type_of_programme="KII"),
    body(
        "K-3",
        secure_link=SHARE_URL,
        type_of_programme="Msna",
        type_of_output="Clean DATASET",
    ),
    body("K-3", secure_link="https://share.example:443/blocked.xlsx"),
    body("K-3", secure_link="HTTPS://share.example/both.xlsx", dataset_type="msna"),
    body("K-3", secure_link="https://share.example/damaged.xlsx", dataset_type="msna"),
    *(
        body("K-2", force_revalidation=value)
        for value in (True, 1, 0, 1.0, "YES", "oFF", "t", "0")
    ),
    *(body(f"K-{number}", dataset_type="msna") for number in range(4, 15)),
    body("K-9", secure_link=SHARE_URL),
]


def webhook_requests():
    bodies = [*INVALID_BODIES, *VALID_BODIES]
    rows = [(at(7 * index), True, text) for index, text in enumerate(bodies)]
    rows += [
        (at(), key_valid, text)
        for key_valid in (False, None)
        for text in (body("K-1"), "[]")
    ]
    offsets = [0, 0, 300, 600, 900.000001, 1000, 5000]
    rows += [
        (at(seconds=offset), True, body("K-20", force_revalidation=offset < 1))
        for offset in offsets
    ]
    rows += [(at(days=day), True, body("K-30")) for day in (-1, 0, 1, 99)]
    return [(request_id, *row) for request_id, row in enumerate(rows)]


def queue_deliveries():
    bodies = [*INVALID_BODIES, *VALID_BODIES]
    delivery_counts = [1, 3, None]
    rows = [
        (f"m{n}", at(n), at(2 * n), delivery_counts[n % 3], text, None)
        for n, text in enumerate(bodies)
    ]
    rows += [
        ("dead", at(30), at(30 * n), n, body("K-3"), n > 5) for n in (5, 4, 3, 2, 1)
    ]
    rows += [("done", at(150), at(390), n, body("K-1"), n == 1) for n in (1, 2, 3, 4)]
    rows.append(("backwards", at(900), at(800), 9, "{", False))
    rows.append(("late", at(990), at(991), 1, "", None))
    deliveries = [(delivery_id, *row) for delivery_id, row in enumerate(rows)]
    return deliveries + deliveries[-8:] + deliveries[-7:]


def make_attachment(name, created, url=None):
    return {
        "filename": name,
        "created": created,
        "url": url,
        "author": {"account_id": "u1"},
    }


def issue_snapshots():
    def make_attachments(key, report_time, dataset_time, url="t/1"):
        report = make_attachment(f"{REPORT_PREFIX}{key}.xlsx", report_time)
        return [report, make_attachment("d.xlsx", dataset_time, url)]

    attachments_by_issue = {
        "K-1": [
            make_attachment("a.xlsx", "2026-05-01T10:00:00.000+0200", "t/2"),
            make_attachment("b.xlsx", "2026-05-01T09:00:00Z", "t/1"),
            make_attachment("tie.xlsx", "2026-05-01T10:00:00.000+0200", "t/1"),
            make_attachment(f"copy {REPORT_PREFIX}K-12.xlsx", "20260430"),
            make_attachment(f"{REPORT_PREFIX}K-2.xlsx", "2026-04-01"),
            make_attachment("DATA.XLSX", "2027-01-01"),
            make_attachment("old.xls", "2027-01-01"),
            make_attachment(None, None),
            None,
        ],
        "K-2": make_attachments(
            "K-2", "2026-05-02 00:00:00", "2026-05-01T23:59:59.999999"
        ),
        "K-3": [],
        "K-4": make_attachments("K-4", "2026-05-02T05:30:00+05:30", "20260502"),
        "K-5": make_attachments("K-5", "junk", "2026-05-02", "t/3"),
        "K-6": make_attachments("K-6", "2026-05-02", "2026-02-30"),
        "K-7": make_attachments("K-7", "2026", " 2026-05-02", "t/20"),
        "K-8": [make_attachment(f"{REPORT_PREFIX}K-8.pdf", None)],
        "K-9": [
            make_attachment("big.xlsx", "junk", "t/big"),
            make_attachment("ok.xlsx", "2026", "t/1"),
        ],
        "K-10": None,
        "K-11": [
            make_attachment("null.xlsx", None, "t/1"),
            make_attachment("empty.xlsx", "", "t/none"),
        ],
        "K-12": make_attachments(
            "K-12", "2026-05-02T24:00:00Z", "2026-05-02T10:00:00Z\n", "t/4"
        ),
        "UNKNOWN": [make_attachment("u.xlsx", "2026-05-02T10:00", "t/1")],
    }
    june_start_ms = int(datetime(2026, 6, 1, tzinfo=UTC).timestamp() * 1000)
    rows = [
        (
            key,
            n,
            at(200),
            {
                "summary": key,
                "updated": june_start_ms + n % 4 - 1,
                "attachments": attachments,
            },
        )
        for n, (key, attachments) in enumerate(attachments_by_issue.items(), 1)
    ]
    rows.insert(
        0,
        (
            "K-1",
            99,
            at(200),
            {"attachments": make_attachments("K-1", "2027-01-01", "2026-01-01")},
        ),
    )
    rows += [
        (
            "K-1",
            1,
            at(60),
            {"attachments": make_attachments("K-1", "2027-01-01", "2026-01-01")},
        ),
        ("K-2", 2, at(-5), {"project": {"project_key": "P"}}),
        ("K-13", 13, at(), {"attachments": []}),
        ("K-13", None, at(1), None),
    ]
    return [(snapshot_id, *row) for snapshot_id, row in enumerate(rows)]


def make_form_json(questions, answers):
    return json.dumps(
        {"design": {"questions": questions}, "state": {"answers": answers}}
    )


def issue_forms():
    choices = [
        {"id": "1", "label": "first"},
        {"id": "2", "label": "\tMSNA and JMMI\u3000"},
        {"id": "3", "label": " "},
        {"id": "1", "label": "Archive"},
        {"id": "4"},
    ]
    questions = {
        "9": {"label": "Comments", "questionKey": "note"},
        "10": {"label": "unanswered", "questionKey": "Comments"},
        "2": {"label": "DATASET TYPE?", "choices": choices},
        "7": {"label": "note", "questionKey": "Comments"},
        "5": {"label": "Published or archived", "choices": choices},
        "6": {"label": "No fallback", "choices": choices},
        "3": {"questionKey": "link to the resource"},
        "4": {"label": "Other repository", "questionKey": ""},
        "8": {},
    }
    answers = {
        "2": {"choices": ["2"], "text": "ignored"},
        "3": {"text": ' https://repo.example/"é" '},
        "4": {"text": "HTTP://upper.example"},
        "5": {"choices": ["1", "x", "3", "4", "1"]},
        "6": {"choices": ["x"], "text": "lost"},
        "7": {"choices": [], "text": "\xa0second\n"},
        "8": {"text": "nameless"},
        "9": {"text": "first"},
        "10": {"text": " "},
        "99": {"text": "stray"},
    }
    repository_form = make_form_json(
        {"1": {"label": "Data Repository"}, "2": {"label": "old data repository"}},
        {"1": {"text": "p/good"}, "2": {"text": "http://p/other"}},
    )
    dataset_type_form = make_form_json(
        {"1": {"label": "Dataset type"}}, {"1": {"text": "Évaluation"}}
    )
    rows = [
        (1, 0, True, make_form_json(questions, answers)),
        (1, 1, True, repository_form),
        (2, 0, False, dataset_type_form),
        (2, 1, True, dataset_type_form),
        (4, 0, True, dataset_type_form[:-1]),
        (5, 0, True, None),
        (
            6,
            0,
            True,
            json.dumps(
                {"design": json.loads(dataset_type_form)["design"], "state": []}
            ),
        ),
        (7, 0, True, dataset_type_form + "}"),
        (8, 0, True, f"[{dataset_type_form}]"),
        (10, 0, True, repository_form),
        (12, 0, True, dataset_type_form),
        (
            11,
            0,
            True,
            inject_deep_nesting(
                dataset_type_form.replace('"state"', '"layout": "DEEP", "state"')
            ),
        ),
        (13, 0, True, '{"design": {}, "state": {}}'),
        (77, 1, True, dataset_type_form),
    ]
    return [(f"f{n}", *row[:3], "Request", None, row[3]) for n, row in enumerate(rows)]


def resource_pages():
    valid_link = '<a href="https://repo.example/files/a b&amp;c.xlsx">'
    non_matching_links = (
        "<a href='https://repo.example/single.xlsx'> <a href=\"https://repo.example.org/a.xlsx\">"
        '<a href="https://repo.example/q.xlsx?x=1"> <a HREF="https://repo.example/upper.xlsx">'
        '<a href="https://repoXexample/a.xlsx"> <a href="https://repo.example/.xlsx">'
    )
    pages = {
        "p/good": (
            399,
            non_matching_links
            + valid_link
            + '<a href="https://repo.example/second.xls">',
        ),
        "p/decoys": (200, non_matching_links),
        "p/data": (200, '<i data-href="https://repo.example/two\nlines.xls">'),
        "p/unclosed": (200, '<a href="https://repo.example/a.xlsx'),
        "p/error": (400, valid_link),
        "p/silent": (None, valid_link),
        "p/empty": (200, None),
    }
    return [(url, at(), *page) for url, page in pages.items()]


def dataset_specs():
    def make_column_spec(name, data_type="text", mandatory=False, allowed=None):
        return name, data_type, mandatory, allowed

    key_column = make_column_spec("uuid", mandatory=True)
    clean_columns = [
        key_column,
        make_column_spec("hh_size", "integer", mandatory=True),
        make_column_spec("cost", "decimal"),
        make_column_spec("day", "date"),
        make_column_spec("water", allowed=["tap", "well"]),
        make_column_spec("rooms", "integer", allowed=["1", "2"]),
    ]
    roster_columns = [
        make_column_spec("member_id"),
        make_column_spec("parent_uuid", mandatory=True),
    ]
    return [
        (
            1,
            "msna",
            "raw_data",
            ["raw_data", "données brutes"],
            True,
            "uuid",
            None,
            [key_column],
        ),
        (
            2,
            "msna",
            "clean_data",
            ["clean_data", "cleaned"],
            True,
            "uuid",
            None,
            clean_columns,
        ),
        (
            3,
            "msna",
            "roster",
            ["roster"],
            False,
            "member_id",
            "parent_uuid",
            roster_columns,
        ),
        (4, "kii", "clean_data", ["clean_data"], True, "uuid", None, [key_column]),
        (5, "kii", "about", ["about"], False, None, None, []),
    ]


HEADER = ["uuid", "hh_size", "cost", "day", "water", "rooms"]
VALID_SHEETS = {
    "raw_data": [HEADER[:2], ["a", "1"]],
    "clean_data": [HEADER[:2], ["a", "1"]],
}
DIRTY_SHEETS = {
    "DONNÉES BRUTES\t": [
        ["cost", "UUID ", "", None, "hh_size", "uuid", "raw_only", "water"],
        ["1", "a", "x", "x", "2", "shadowed", "r", "tap"],
        ["5", " a ", None, None, "9"],
        None,
        ["1,5", "b", None, None, "3", None, None, " "],
        ["", "c", None, None, "1"],
        ["2", "gone"],
        ["2", "dropped"],
        ["2", "kept"],
        ["2", "\u2003"],
        [],
    ],
    "Cleaned": [
        HEADER,
        ["a", "\xa02\n", "1.0", "2026-02-29", "Tap", "3"],
        ["b", "+003", "1.5", "2024-02-29", None, "x"],
        ["c", "", "1e3", "2026-1-01", "n/a", "1"],
        ["A", "١٢", ".5", "0000-01-01", "well", "1", "beyond"],
        ["kept", "9" * 30, "-5.", "20260101"],
        ["new", "000000007", "-0.0"],
        [None, "1.0"],
        ["b", "4"],
        ["b\t", "5"],
    ],
    "roster": [
        ["member_id", "parent_uuid"],
        ["m1", "a"],
        ["m1", " a"],
        ["m3", "gone"],
        ["m4", "B"],
        ["m5", " "],
    ],
}
# Row numbers are 1-based; a None entry skips a row number.
SHEETS = {
    1: VALID_SHEETS,
    2: DIRTY_SHEETS,
    3: {
        **VALID_SHEETS,
        "Clean_Data": [HEADER],
        " clean_data": [None, ["a"]],
        "clean-data": [["x"]],
    },
    4: {
        "raw_data": [["id"], ["a"]],
        "cleaned": [HEADER],
        "roster": [["parent_uuid"], ["a"]],
    },
    5: {
        "Sheet1": [["k", "v"], ["1", "-2"], ["2", "10"], ["3", "b"], ["4", "B"]],
        "": [[" "]],
    },
    6: {
        "clean_data": [["uuid", "water"], ["new", "tap"], ["c"], ["six"]],
        "about": [["t"], ["t"]],
    },
    7: {
        "clean_data": [["water", "uuid"], ["well", "new"], [" ", "c"], [None, "seven"]]
    },
    8: {"clean_data": [["uuid"], ["seven"], ["a"]]},
    9: {"clean_data": [["uuid"], ["alone"]]},
    12: {"roster": [["parent_uuid"]]},
    13: {
        "cleaned": [
            HEADER,
            *([key, "1", "2", "2026-01-01", "tap", "1"] for key in "xy"),
        ]
    },
    21: DIRTY_SHEETS,
    22: VALID_SHEETS,
    404: VALID_SHEETS,
}


def sheet_rows(sheets=SHEETS):
    rows = [
        (file_id, name, row_no, cells)
        for file_id, sheets_by_name in sheets.items()
        for name, table in sheets_by_name.items()
        for row_no, cells in enumerate(table, 1)
        if cells is not None
    ]
    return rows[::-1] + rows[::2]


def cleaning_log():
    entries = [
        ("a", "cost", "change", "wrong"),
        (" a", " COST", "Change\n", "1.0 "),
        ("b", "cost", "change", "1.50"),
        ("b", "water", "change", ""),
        ("c", "hh_size", "change", None),
        ("c", "cost", "keep", "1e3"),
        ("a", "raw_only", "change", "s"),
        ("a", "uuid", "change", "renamed"),
        ("a", "nowhere", "change", "1"),
        ("nobody", "cost", "change", "1"),
        ("gone", "cost", "change", "3"),
        ("gone", None, " REMOVE", None),
        ("gone", None, "remove", None),
        ("kept", None, "remove", None),
        ("nobody", None, "remove", None),
        (" ", "cost", "change", "1"),
        ("b", " ", "change", "1"),
        (None, None, None, None),
    ]
    rows = [
        (file_id, *entry[:3], "old", entry[3], None)
        for file_id in (2, 3, 4, 20)
        for entry in entries
    ]
    return [(entry_id, *row) for entry_id, row in enumerate(rows)][::-1]


def dataset_files():
    valid_workbook = build_workbook_from_rows(VALID_SHEETS)
    mixed_cells_workbook = build_workbook_from_xml(
        {
            "R&D <1>": (
                '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2"/><c r="AA2"><v>1.50</v></c></row>'
                '<row r="3"><c r="A3"/></row>'
                '<row r="7"><c r="A7" t="str"><f>A1</f><v> a&amp;b </v></c>'
                '<c r="B7" t="inlineStr"><is><t/></is></c><c r="C7" t="b"><v>1</v></c></row>'
            ),
            "no cells": "",
        },
        shared_strings="<si><r><t>two </t></r><r><t>runs 😀</t></r></si>",
    )
    malformed_workbook = build_workbook_from_xml(
        {"fine": '<row><c r="A1"><v>1</v></c></row>', "cut": "<row>"}
    )
    rows = [
        (1, "t/1", "K-1", "msna", 0, SIZE_LIMIT_BYTES, None),
        (2, "t/2", "K-1", "msna", 0, 0, None),
        (3, "t/3", "K-1", "msna", 1, 9, None),
        (4, "t/4", "K-1", "msna", 20, 9, None),
        (5, "no scheme#part", "K-5", None, 1, 9, None),
        (6, "https://user@repo.example/6", "K-6", "kii", 2, 9, None),
        (7, "https://repo.example/files/a b&amp;c.xlsx", "K-6", "kii", 20, 9, None),
        (8, "a+b://Repo.example?x", "K-8", "kii", 21, None, None),
        (9, "https://share.example:443/blocked.xlsx", "K-9", "MSNA", 1, 9, None),
        (10, "t/none", "K-11", "msna", 1, 9, None),
        (11, "t/big", "K-9", "msna", 1, SIZE_LIMIT_BYTES + 1, valid_workbook),
        (12, "t/12", "K-12", "msna", 1, 9, None),
        (13, "t/13", "K-13", "msna", 1, 9, None),
        (20, SHARE_URL, "K-3", "msna", 1, 9, build_workbook_from_rows(DIRTY_SHEETS)),
        (21, "HTTPS://share.example/both.xlsx", "K-3", "msna", 20, 9, valid_workbook),
        (
            22,
            "https://share.example/damaged.xlsx",
            "K-3",
            "msna",
            1,
            9,
            valid_workbook[:-40],
        ),
        (23, "t/23", "K-3", "msna", 1, 0, b""),
        (24, "t/24", "K-3", "msna", 1, 9, build_archive({"notes.txt": "no workbook"})),
        (25, "t/25", "K-3", None, 1, 9, mixed_cells_workbook),
        (26, "t/26", "K-3", "msna", 1, 9, malformed_workbook),
        (27, "t/27", "K-3", "msna", 1, None, build_workbook_from_xml({"empty": ""})),
    ]
    return [(*row[:2], "f.xlsx", *row[2:4], at(days=row[4]), *row[5:]) for row in rows]


def finding(rule, details=None, **more):
    return {
        "rule": rule,
        "message": f"on {rule}",
        "severity": "high",
        "details": details,
        **more,
    }


def response(success=False, version="2.9.3", **overrides):
    counters = ["admin_errors", "errors", "warnings", "info", "admin_info", "passed"]
    metadata = {
        "dataset_type": "jmmi",
        "validation_date": "",
        "file_name": "données.xlsx",
        "validator_version": "7.1",
        "spec_version": version,
    }
    document = {
        "success": success,
        "summary": dict.fromkeys(counters, 0),
        "metadata": metadata,
    }
    return json.dumps(document | overrides)


def run(run_id, response_json, issue_key="K-1", finished_at=START_TIME, report_bytes=9):
    return (
        run_id,
        issue_key,
        "P",
        "jmmi",
        finished_at,
        response_json,
        report_bytes,
        True,
        True,
    )


def validator_responses():
    single_row_details = {"row": [1]}
    long_rule = "😀 is where this long rule name "
    rule_names = [
        "A/B",
        "AB",
        "AB_1",
        "ab",
        "",
        "[']",
        *(long_rule + str(n) for n in range(12)),
    ]
    raw_details_json = """{
        "n": [1.50, 1E3, -0, 12345678.9, 1e999], "": [[1.10, "\\ud83d\\ude00\\/"], {}, 1, 2, 3]
    }"""
    singular_key_summary = dict.fromkeys(
        ["admin_error", "error", "warning", "info", "admin_info"], 0
    )
    singular_key_summary["passed"] = True
    payloads = [
        None,
        "",
        "[]",
        response()[:-1],
        response() + "]",
        "{}",
        response(
            True,
            "02.10.0",
            passed=[finding("b"), finding("B"), finding("b")],
            unknown=[1],
        ),
        response("true", "2.10"),
        response(
            summary=singular_key_summary,
            error=[finding("One")],
            warning=[finding("Two")],
        ),
        response(summary={**singular_key_summary, "errors": 1.0}),
        response(
            errors=None, error=[finding("Hidden")], warnings={"rule": "x"}, info="text"
        ),
        response(
            errors=[],
            error="ignored",
            metadata={"dataset_type": 5, "file_name": "only"},
        ),
        response(
            errors=[1, '{"details": {}}', None, [], {}, finding(5, [1], message=None)]
        ),
        response(errors=[finding("X", sheet_name=3)]),
        inject_deep_nesting(response("DEEP", errors=[finding("X", sheet_name="DEEP")])),
        response(errors=[finding("X", '{"a": [1]}')]),
        response(
            True,
            passed=[finding("X"), finding("Y"), finding("Z")],
            info=[finding("Y", {"count": 1})],
            warnings=[finding("X", sheet_name="s", column_name=None)],
            errors=[finding("Q"), finding("P"), finding("Q")],
            admin_errors=[finding("P")],
            admin_info=[finding("Z", single_row_details)],
        ),
        response(
            info=[
                finding(
                    "Mandatory",
                    {"Row": [7], "uuid": "u", "none": None, "deep": {"b": 1}},
                )
            ],
            errors=[
                finding(
                    "Mandatory",
                    {"value": ["[1]", None, True, " <&>\r\n"], "row": [1] * 4},
                ),
                finding("Empty", {"z": [], "a": []}),
                finding(
                    "Mandatory", {"row": [1, 2], "value": ['"é"\t', False], "limit": 3}
                ),
                finding("Mandatory", {"row": [], "limit": 3}),
                finding("Mandatory", {"other": ["=1+1", "_x0041_"]}),
                finding("Spelled", "SPELLED"),
            ],
        ).replace('"SPELLED"', raw_details_json),
        response(warnings=[finding(name, single_row_details) for name in rule_names]),
        response(
            errors=[finding("Big", {"n": [0] * 49_999}), finding("Cut", {"n": [1, 2]})]
            * 2
        ),
    ]
    sizes = [
        None,
        SIZE_LIMIT_BYTES,
        SIZE_LIMIT_BYTES + 1,
        int(250.25 * 2**20),
        int(250.75 * 2**20),
        9,
        9,
    ]
    flags = [(True, True), (None, True), (False, None), (True, False), (False, True)]
    projects = ["P", "p", "", None]
    dataset_types = ["jmmi", "", None]
    rows = [
        (
            n,
            f"K-{n % 5}",
            projects[n % 4],
            dataset_types[n % 3],
            at(days=n),
            payload,
            sizes[n % 7],
        )
        + flags[n % 5]
        for n, payload in enumerate(payloads)
    ]
    failed_rules_by_run = [["P", "Q", "Q"], None, ["P", "Q", "R"], [], ["R"], []]
    for issue_key, interval_hours in (
        ("K-30", 0),
        ("K-31", 1),
        ("K-32", 7),
        ("K-33", 170),
    ):
        for run_index, rules in enumerate(failed_rules_by_run):
            payload = (
                None
                if rules is None
                else response(not rules, errors=list(map(finding, rules)))
            )
            rows.append(
                run(len(rows), payload, issue_key, at(hours=interval_hours * run_index))
            )
    return rows + rows[-9:] + rows[14:17]


def log_line(logged_at, message, **fields):
    defaults = {
        "timestamp": logged_at.isoformat(),
        "level": "INFO",
        "logger": "w",
        "message": message,
    }
    return json.dumps(defaults | fields)


def service_logs():
    invalid_timestamps = [
        "2026-05-03T10:00:00",
        "2026-05-03 10:00:00Z",
        "2026-02-30T10:00:00Z",
        "",
        5,
    ]
    lines = [
        log_line(at(-1), "job finished", issue_key="K-1"),
        log_line(at(), "job started", issue_key="K-1"),
        log_line(
            at(), "step", issue_key="K-1", duration_ms=2**63 - 1, status_code=2**63
        ),
        log_line(
            at(1), "job finished", issue_key="K-2", duration_ms="slow", empty=None
        ),
        log_line(
            at(1, microseconds=1999), "job failed", issue_key="K-1", exception_type="E"
        ),
        log_line(
            at(2), "job finished", issue_key="K-1", level="CRITICAL", duration_ms=1.0
        ),
        log_line(
            at(15), "job started", issue_key="K-2", level="ERROR", duration_ms=True
        ),
        log_line(at(16), "job started", issue_key=5, level="error", duration_ms=-3),
        log_line(at(17), "job failed", issue_key="K-2"),
        log_line(
            at(), "job skipped", timestamp="2026-05-04T05:30:00.5+05:30", duration_ms=4
        ),
        log_line(
            at(40), "trying link", secure_link=SHARE_URL, Nested={"b": [1], "a": None}
        ),
        log_line(at(41), "trying link", secure_link=SHARE_URL + "2").replace(
            "?", "\\u003f"
        ),
        log_line(at(42), "trying link", secure_link="#"),
        log_line(at(43), "trying link", secure_link="https://share.example/plain"),
        log_line(at(44), "trying link", secure_link=None),
        inject_deep_nesting(
            log_line(at(45), "trying link", secure_link=SHARE_URL, duration_ms="DEEP")
        ),
        log_line(at(), None, secure_link=SHARE_URL),
        log_line(at(), "twice") * 2,
        *(
            log_line(at(), "job started", timestamp=value)
            for value in invalid_timestamps
        ),
        f"plain text {SHARE_URL}",
        "[]",
        None,
    ]
    rows = [(n, "r1", at(-n), line) for n, line in enumerate(lines)]
    rows.append(
        (len(rows), "r2", at(), log_line(at(1), "job finished", issue_key="K-1"))
    )
    return rows + rows[:12]


def write_edge_case_tables(output_dir):
    desks = [("P", 11, 1, "With a desk"), ("Q", 12, 2, "Without runs")]
    builders = [
        webhook_requests,
        queue_deliveries,
        issue_snapshots,
        issue_forms,
        resource_pages,
        dataset_specs,
        sheet_rows,
        cleaning_log,
        dataset_files,
        validator_responses,
        service_logs,
    ]
    tables = {builder.__name__: builder() for builder in builders}
    return write_tables(output_dir, service_desks=desks, **tables)
