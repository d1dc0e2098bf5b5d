"""Brute-force reference implementations for sheet parsing, validation and dataset comparison."""

import functools
import hashlib
import io
import itertools
import re
import zipfile
from collections import Counter
from datetime import date
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from tests.brute_force import intake
from tests.brute_force.common import MAX_FILE_BYTES, normalize_text, group_by, strip

NUMBER_RE = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


class Sheet:
    def __init__(self, name, rows, specs):
        self.name = name
        self.spec = next(
            (spec for spec in specs if normalize_text(name) in spec.aliases), None
        )
        self.columns = {}
        for idx, cell in enumerate(rows.get(1, [])):
            if normalize_text(cell):
                self.columns.setdefault(normalize_text(cell), idx)
        self.rows = {
            row_no: {
                name: dict(enumerate(cells)).get(idx)
                for name, idx in self.columns.items()
            }
            for row_no, cells in sorted(rows.items())
            if row_no > 1
        }
        self.has_key = self.spec is not None and self.spec.key_column in self.columns
        self.keys = self.values(self.spec.key_column) if self.has_key else {}
        self.record_rows = {key: row_no for row_no, key in reversed(self.keys.items())}
        self.records = {
            key: {name: strip(cell) for name, cell in self.rows[row_no].items()}
            for key, row_no in self.record_rows.items()
        }

    def values(self, column):
        """Return the non-blank values of a column, keyed by row number."""
        return {
            no: strip(row[column])
            for no, row in self.rows.items()
            if strip(row.get(column))
        }


class Dataset:
    def __init__(self, t, file, dataset_type, rows_by_sheet):
        self.file = file
        self.id = file.file_id
        self.type = dataset_type
        self.specs = [
            spec for spec in t.dataset_specs if spec.dataset_type == dataset_type
        ]
        self.sheets = [
            Sheet(name, rows, self.specs) for name, rows in rows_by_sheet.items()
        ]
        self.matched = [sheet for sheet in self.sheets if sheet.spec]
        log = [e for e in logs_by_file(t)[self.id] if strip(e.record_id)]
        self.removals = {
            strip(e.record_id) for e in log if normalize_text(e.change_type) == "remove"
        }
        changes = [e for e in log if normalize_text(e.change_type) == "change"]
        self.corrected = self.removals | {strip(e.record_id) for e in changes}
        self.changes = {
            (strip(e.record_id), normalize_text(e.column_name)): strip(e.new_value)
            for e in changes
            if normalize_text(e.column_name)
        }

    def matching(self, *names):
        return [sheet for sheet in self.matched if sheet.spec.sheet in names]

    def sole(self, name):
        matches = self.matching(name)
        return matches[0] if len(matches) == 1 else None

    def ids(self, *names):
        return {key for sheet in self.matching(*names) for key in sheet.records}


@functools.cache
def logs_by_file(t):
    return group_by(
        sorted(t.cleaning_log, key=lambda e: e.entry_id), lambda e: e.file_id
    )


@functools.cache
def stored_rows(t):
    files = {}
    for row in t.sheet_rows:
        files.setdefault(row.file_id, {}).setdefault(row.sheet_name, {})[
            row.row_no
        ] = row.cells
    return files


@functools.cache
def datasets(t):
    rows = stored_rows(t)
    files = [file for file in t.dataset_files if file.file_id in rows]
    return [Dataset(t, file, file.dataset_type, rows[file.file_id]) for file in files]


def for_all_datasets(check):
    return lambda t: [(d.id, *violation) for d in datasets(t) for violation in check(d)]


def missing_sheets(d):
    return [
        (s.sheet, d.type) for s in d.specs if s.is_required and not d.matching(s.sheet)
    ]


def duplicate_sheets(d):
    for spec in d.specs:
        if len(names := sorted(sheet.name for sheet in d.matching(spec.sheet))) > 1:
            yield spec.sheet, len(names), "/".join(names)


def mandatory_gaps(d):
    for sheet in d.matched:
        for name in [
            c["column_name"] for c in sheet.spec.column_specs if c["mandatory"]
        ]:
            if name not in sheet.columns:
                yield sheet.name, name, 1, "missing_column"
            else:
                blanks = sheet.rows.keys() - sheet.values(name).keys()
                yield from (
                    (sheet.name, name, row_no, "blank_value") for row_no in blanks
                )


def find_duplicate_keys(d):
    for sheet in d.matched:
        for key, row_nos in group_by(sheet.keys, sheet.keys.get).items():
            if len(row_nos) > 1:
                yield sheet.name, key, row_nos


def repeated_keys(d):
    return [
        (name, no, key, len(nos), nos[0])
        for name, key, nos in find_duplicate_keys(d)
        for no in nos
    ]


def fits(value, data_type):
    if data_type == "date":
        try:
            return date.fromisoformat(value).isoformat() == value
        except ValueError:
            return False
    if data_type == "text":
        return True
    return NUMBER_RE.fullmatch(value) and (data_type == "decimal" or "." not in value)


def schema_violations(d):
    for sheet in d.matched:
        for column in sheet.spec.column_specs:
            name = column["column_name"]
            for row_no, value in sheet.values(name).items():
                if not fits(value, column["data_type"]):
                    yield sheet.name, row_no, name, "wrong_type", sheet.rows[row_no][
                        name
                    ]
                elif column["allowed"] is not None and value not in column["allowed"]:
                    yield sheet.name, row_no, name, "not_allowed", sheet.rows[row_no][
                        name
                    ]


def get_shared_cells(old, new):
    return {
        (key, name): (old.records[key][name], new.records[key][name])
        for key in old.records.keys() & new.records.keys()
        for name in old.columns.keys() & new.columns.keys()
    }


def log_discrepancies(d):
    raw = d.sole("raw_data")
    clean = d.sole("clean_data")
    if not (raw and clean):
        return
    cells = get_shared_cells(raw, clean)
    for cell, (before, after) in cells.items():
        if before != after and cell not in d.changes:
            yield *cell, "unlogged", before, after, None
    for cell, logged in d.changes.items():
        if cell not in cells:
            yield *cell, "no_target", None, None, logged
        elif cells[cell][1] != logged:
            yield *cell, "not_applied", *cells[cell], logged


check_missing_sheet = for_all_datasets(missing_sheets)
check_duplicate_sheets = for_all_datasets(duplicate_sheets)
check_mandatory = for_all_datasets(mandatory_gaps)
check_unique = for_all_datasets(repeated_keys)
check_schema = for_all_datasets(schema_violations)
check_cleaning_log = for_all_datasets(log_discrepancies)


@for_all_datasets
def check_unique_stream(d):
    return [
        (name, key, len(nos), nos[0], nos[-1])
        for name, key, nos in find_duplicate_keys(d)
    ]


@for_all_datasets
def check_removed_records(d):
    if all(
        sheet and sheet.has_key for sheet in (d.sole("raw_data"), d.sole("clean_data"))
    ):
        raw = d.ids("raw_data")
        clean = d.ids("clean_data")
        problems = {
            "unlogged_removal": raw - clean - d.removals,
            "not_removed": d.removals & clean,
            "added": clean - raw - d.removals,
            "unknown_record": d.removals - raw - clean,
        }
        yield from (
            (key, problem) for problem, keys in problems.items() for key in keys
        )


@for_all_datasets
def check_sheet_links(d):
    if (clean := d.sole("clean_data")) and clean.has_key:
        for sheet in d.matched:
            parent_keys = sheet.values(sheet.spec.parent_column).items()
            yield from (
                (sheet.name, no, key)
                for no, key in parent_keys
                if key not in clean.records
            )


@for_all_datasets
def validate_custom_rule(d):
    clean = d.sole("clean_data")
    roster = d.sole("roster")
    if d.type == "msna" and clean and roster and "parent_uuid" in roster.columns:
        member_counts = Counter(roster.values("parent_uuid").values())
        for key, record in clean.records.items():
            size = record.get("hh_size") or ""
            if re.fullmatch("[0-9]{1,9}", size) and int(size) != member_counts[key]:
                yield key, "RosterSize", clean.record_rows[key], int(
                    size
                ), member_counts[key]


@for_all_datasets
def cleaning_log_replay(d):
    if raw := d.sole("raw_data"):
        for key in raw.records.keys() - d.removals:
            for name, value in raw.records[key].items():
                yield key, name, d.changes.get((key, name), value), (
                    key,
                    name,
                ) in d.changes


def count_violations(d):
    if not d.sheets or not d.specs:
        return {"UnknownType" if d.sheets else "Unreadable": 1}
    rules = {
        "MissingSheet": missing_sheets,
        "DuplicateSheetMatches": duplicate_sheets,
        "Mandatory": mandatory_gaps,
        "UniqueColumn": repeated_keys,
        "Schema": schema_violations,
        "CleaningLog": log_discrepancies,
    }
    return {rule: len(list(check(d))) for rule, check in rules.items()}


def open_dataset(t, file, dataset_type):
    return Dataset(t, file, dataset_type, read_file_rows(t, file))


def read_file_rows(t, file):
    if file.workbook is None:
        return stored_rows(t).get(file.file_id, {})
    sheets = {}
    for name, row_no, col_no, text in workbook_cells(file.workbook) or []:
        cells = sheets.setdefault(name, {}).setdefault(row_no, [])
        cells += [None] * (col_no - len(cells))
        cells[col_no - 1] = text
    return sheets


def validate_datasets(t):
    for file in t.dataset_files:
        if file.workbook is None:
            counts = count_violations(open_dataset(t, file, file.dataset_type))
            for rule, count in counts.items():
                bucket = (
                    "admin_errors"
                    if len(counts) == 1
                    else "errors" if count else "passed"
                )
                yield file.file_id, rule, bucket, count, not any(counts.values())


def validate_workbooks(t):
    for file in t.dataset_files:
        if file.workbook is not None:
            d = open_dataset(t, file, file.dataset_type)
            failed = +Counter(count_violations(d))
            size_stats = len(d.sheets), sum(len(sheet.rows) for sheet in d.sheets)
            yield d.id, *size_stats, failed.total(), ", ".join(
                sorted(failed)
            ), not failed


def submission_worker(t):
    files = {file.file_id: file for file in t.dataset_files}

    @functools.cache
    def count_file_violations(file_id, dataset_type):
        return sum(
            count_violations(open_dataset(t, files[file_id], dataset_type)).values()
        )

    for d, stop_reason, file_id in intake.triage_deliveries(t):
        ids = d.delivery_id, d.message_id, d.issue_key
        if stop_reason:
            yield *ids, stop_reason, None, None, None, stop_reason in (
                "unknown_issue",
                "no_dataset",
            )
        else:
            dataset_type, _ = intake.resolve_dataset_type(t, d)
            count = count_file_violations(file_id, dataset_type)
            yield *ids, (
                "failed" if count else "passed"
            ), file_id, dataset_type, count, False


def build_report_sheets(d, cover_text, max_detail_rows):
    """Return a dataset's report rows by sheet name. Only the cover sheet has no header row."""
    checks = {
        "MissingSheet": (missing_sheets, "sheet dataset_type"),
        "DuplicateSheetMatches": (duplicate_sheets, "sheet match_count sheet_list"),
        "Mandatory": (mandatory_gaps, "sheet_name column_name row_no problem"),
        "UniqueColumn": (
            repeated_keys,
            "sheet_name row_no key_value occurrences first_row_no",
        ),
        "Schema": (
            schema_violations,
            "sheet_name row_no column_name problem cell_text",
        ),
        "CleaningLog": (
            log_discrepancies,
            "record_id column_name problem raw_value clean_value logged_value",
        ),
    }
    summary = []
    details = {}
    remaining = max_detail_rows
    for rule, count in (+Counter(count_violations(d))).items():
        severity = "error" if rule in checks else "admin"
        summary.append((severity, rule, "", "", f"Violations: {count}"))
        if rule in checks:
            check, headers = checks[rule]
            if remaining > 0:
                details[f"Details - {rule}"] = [
                    headers.split(),
                    *sorted(check(d))[:remaining],
                ]
            remaining -= count
    if remaining < 0:
        notice = f"Detailed findings have been truncated to the first {max_detail_rows} rows."
        summary.insert(0, ("WARNING", "Export Truncated", "", "", notice))
    headers = "Severity", "Rule", "Sheet Name", "Column Name", "Message"
    sheets = {"Validation Summary": [headers, *summary]}
    no_details = {
        "Detailed Findings": [["Notice"], ["No detailed row-level findings generated."]]
    }
    return (
        {"read_me": [[], [cover_text]]} | sheets | (details or no_details)
        if summary
        else sheets
    )


def worker_reports(t, max_detail_rows=50_000):
    files = {file.file_id: file for file in t.dataset_files}
    filenames = {row[0]: row[-1] for row in intake.source_resolve(t)}
    reports = {
        (row[2], *row[4:6]): row[0]
        for row in submission_worker(t)
        if row[6] is not None
    }
    for (issue_key, file_id, dataset_type), delivery_id in reports.items():
        cover_text = (
            f"Details\nFile Name: Validation_Report_{issue_key}.xlsx\n"
            f"Dataset file: {filenames[delivery_id]}\nValidation Date: 2026-07-01T00:00:00Z\n"
            "Service Version: unknown\nValidator Version: unknown\nSpec Version: unknown"
        )
        sheets = build_report_sheets(
            open_dataset(t, files[file_id], dataset_type), cover_text, max_detail_rows
        )
        for sheet_no, (name, rows) in enumerate(sheets.items(), 1):
            for row_no, row in enumerate(rows):
                for col_no, cell in enumerate(row, 1):
                    text = "" if cell is None else str(cell)
                    yield issue_key, file_id, dataset_type, sheet_no, name, row_no, col_no, text


def worker_violations(t):
    files = {file.file_id: file for file in t.dataset_files}
    for key in {row[4:6] for row in submission_worker(t) if row[3] == "failed"}:
        d = open_dataset(t, files[key[0]], key[1])

        def build_row(
            rule, sheet="", row_no=0, record="", column="", problem=None, *values
        ):
            return (
                *key,
                rule,
                sheet,
                row_no,
                record,
                column,
                problem,
                *[*values, *[None] * 3][:3],
            )

        if not d.sheets or not d.specs:
            yield build_row(*count_violations(d))
            continue
        for sheet, _ in missing_sheets(d):
            yield build_row("MissingSheet", sheet)
        for sheet, _, names in duplicate_sheets(d):
            yield build_row("DuplicateSheetMatches", sheet, 0, "", "", None, names)
        for sheet, column, row_no, problem in mandatory_gaps(d):
            yield build_row("Mandatory", sheet, row_no, "", column, problem)
        for sheet, row_no, value, *_ in repeated_keys(d):
            yield build_row("UniqueColumn", sheet, row_no, "", "", None, value)
        for sheet, row_no, *cell in schema_violations(d):
            yield build_row("Schema", sheet, row_no, "", *cell)
        for record, column, problem, raw, clean, logged in log_discrepancies(d):
            yield build_row(
                "CleaningLog", "", 0, record, column, problem, clean, raw, logged
            )


def worker_publish(t):
    desks = {
        desk.project_key: desk.desk_id for desk in t.service_desks if desk.project_key
    }
    runs = sorted(t.validator_responses, key=lambda run: (run.finished_at, run.run_id))
    for d, stop_reason, _ in intake.triage_deliveries(t):
        if not stop_reason:
            run = next(
                (run for run in runs[::-1] if run.finished_at <= d.delivered_at), None
            )
            ids = d.delivery_id, d.issue_key, run and run.run_id
            if d.project_key in desks and (not run or run.portal_up):
                yield *ids, "portal", desks[d.project_key], False
            else:
                route = "standard" if not run or run.standard_up else "failed"
                yield *ids, route, None, d.project_key in desks


@functools.cache
def all_files(t):
    return [open_dataset(t, file, file.dataset_type) for file in t.dataset_files]


def check_plausibility(t):
    limits = {
        "duration_min": (10, 240),
        "hh_size": (1, 30),
        "head_age": (15, 110),
        "age": (0, 110),
    }
    for d, sheet in ((d, sheet) for d in all_files(t) for sheet in d.matched):
        for column in sheet.spec.column_specs:
            name = column["column_name"]
            data_type = column["data_type"]
            low, high = limits.get(name, (0, float("inf")))
            for row_no, value in sheet.values(name).items():
                if data_type == "text" or not fits(value, data_type):
                    continue
                if data_type == "date":
                    problems = {
                        "future_date": value > d.file.landed_at.date().isoformat()
                    }
                else:
                    problems = {
                        "too_low": Decimal(value) < low,
                        "too_high": Decimal(value) > high,
                    }
                for problem in filter(problems.get, problems):
                    yield d.id, sheet.name, row_no, name, problem, sheet.rows[row_no][
                        name
                    ]


def spec_assignment(t):
    def is_similar(left, right):
        return left and 10 * len(left & right) >= 6 * len(left | right)

    without_spec = [d for d in all_files(t) if not d.specs]
    columns = {
        d.id: {name for sheet in d.sheets for name in sheet.columns}
        for d in without_spec
    }
    roots = {file_id: file_id for file_id in columns}
    for left, right in itertools.combinations(columns, 2):
        if roots[left] != roots[right] and is_similar(columns[left], columns[right]):
            merged = roots[left], roots[right]
            roots = {
                fid: min(merged) if root in merged else root
                for fid, root in roots.items()
            }

    for root, members in group_by(without_spec, lambda d: roots[d.id]).items():
        sheets = [(d.id, sheet) for d in members for sheet in d.sheets]
        by_name = group_by(sheets, lambda item: normalize_text(item[1].name) or "")
        files = {
            name: {file_id for file_id, _ in group} for name, group in by_name.items()
        }
        common_cols, clusters = {}, {}
        for name in sorted(by_name, key=lambda name: (-len(files[name]), name)):
            counts = Counter(
                column for _, sheet in by_name[name] for column in sheet.columns
            )
            common_cols[name] = {
                column for column in counts if 2 * counts[column] >= len(by_name[name])
            }
            similar = [
                cluster
                for cluster in clusters
                if is_similar(common_cols[cluster], common_cols[name])
            ]
            overlaps = {
                cluster: len(clusters[cluster] & files[name]) for cluster in similar
            }
            cluster = min(overlaps, key=overlaps.get, default=name)
            cluster = (
                cluster if 2 * overlaps.get(cluster, 0) < len(files[name]) else name
            )
            clusters[cluster] = clusters.get(cluster, set()) | files[name]
            yield from (
                (fid, sheet.name, f"proposed_{root}", cluster)
                for fid, sheet in by_name[name]
            )


def submission_worker_stream(t):
    for key, deliveries in group_by(
        intake.triage_deliveries(t), lambda item: item[0].issue_key
    ).items():
        dead_letter_count = sum(
            reason in ("malformed", "exhausted") for _, reason, _ in deliveries
        )
        force_flags = [
            d.force_revalidation for d, reason, _ in deliveries if not reason
        ]
        yield key, len(deliveries), dead_letter_count, sum(force_flags), bool(
            force_flags
        )


@functools.cache
def workbook_cells(content):
    """Parse a standard-layout workbook into `(sheet, row, column, text)` tuples; None if corrupt."""
    try:
        return list(_iter_cells(zipfile.ZipFile(io.BytesIO(content))))
    except (zipfile.BadZipFile, LookupError, ExpatError):
        return None


def _iter_cells(archive):
    def read_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    relations = read_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        r.getAttribute("Id"): r.getAttribute("Target").removeprefix("/xl/")
        for r in relations
    }
    shared_strings = (
        read_elements("sharedStrings.xml", "si")
        if "sharedStrings.xml" in parts.values()
        else []
    )
    for sheet in read_elements("workbook.xml", "sheet"):
        for cell in read_elements(parts[sheet.getAttribute("r:id")], "c"):
            letters, digits = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = sum(
                26**power * (ord(c) - 64) for power, c in enumerate(reversed(letters))
            )
            cell_ref = sheet.getAttribute("name"), int(digits), column
            if cell.getElementsByTagName("is"):
                yield *cell_ref, get_text(cell, "t")
            elif cell.getAttribute("t") == "s":
                yield *cell_ref, get_text(shared_strings[int(get_text(cell, "v"))], "t")
            elif cell.getElementsByTagName("v"):
                yield *cell_ref, get_text(cell, "v")


def workbook_ingest(t):
    for file in t.dataset_files:
        if file.workbook is None:
            continue
        if (cells := workbook_cells(file.workbook)) is None:
            yield file.file_id, "", 0, 0, None, "unreadable"
        else:
            yield from ((file.file_id, *cell, "ok") for cell in cells)


def workbook_landing_stream(t):
    sheets = group_by(workbook_ingest(t), lambda cell: (*cell[:2], cell[5]))
    for (file_id, name, status), cells in sheets.items():
        size_stats = len(cells), len({c[2] for c in cells}), max(c[3] for c in cells)
        yield file_id, name, status, *(size_stats if status == "ok" else (0, 0, 0))


def dataset_file_scan(t):
    for f in t.dataset_files:
        if f.size_bytes is None or f.size_bytes > MAX_FILE_BYTES:
            yield f.file_id, f.url, (
                "oversized" if f.size_bytes else "missing"
            ), None, None
        elif f.workbook is None:
            yield f.file_id, f.url, "accepted", None, None
        else:
            digest = hashlib.sha256(f.workbook).hexdigest()
            yield f.file_id, f.url, "accepted", len(f.workbook), digest


def get_datasets_in_landing_order(t):
    return sorted(datasets(t), key=lambda d: (d.file.landed_at, d.id))


def dataset_version_diff(t):
    versions = [
        d
        for d in get_datasets_in_landing_order(t)
        if getattr(d.sole("clean_data"), "has_key", False)
    ]
    for key, history in group_by(versions, lambda d: d.file.issue_key).items():
        for older, newer in itertools.pairwise(history):
            old = older.ids("clean_data")
            new = newer.ids("clean_data")
            cells = get_shared_cells(older.sole("clean_data"), newer.sole("clean_data"))
            changed = [record for (record, _), (a, b) in cells.items() if a != b]
            counts = len(new - old), len(old - new), len(set(changed)), len(changed)
            yield newer.id, key, older.id, *counts


def reused_records(t):
    first_seen_in = {}
    for d in get_datasets_in_landing_order(t):
        ids = d.ids("clean_data")
        sources = [first_seen_in.setdefault(key, d.file) for key in ids]
        if reused := Counter(
            f.file_id for f in sources if f.issue_key != d.file.issue_key
        ):
            top_source = max(sorted(reused), key=reused.get)
            yield d.id, d.file.issue_key, len(
                ids
            ), reused.total(), reused.total() / len(ids), top_source


def dataset_families(t):
    components = []
    for d in datasets(t):
        if ids := d.ids("raw_data", "clean_data"):
            connected = [
                component
                for component in components
                if not ids.isdisjoint(component[0])
            ]
            components = [
                component for component in components if ids.isdisjoint(component[0])
            ]
            members = [
                d,
                *(member for _, other_members in connected for member in other_members),
            ]
            components.append(
                (ids.union(*(other_ids for other_ids, _ in connected)), members)
            )
    for _, members in components:
        stats = (
            min(d.id for d in members),
            len(members),
            len({d.file.issue_key for d in members}),
        )
        yield from ((d.id, *stats) for d in members)


def column_profile(t):
    for file_id, sheets in stored_rows(t).items():
        for sheet in (Sheet(name, rows, []) for name, rows in sheets.items()):
            for name in sheet.columns:
                values = Counter(sheet.values(name).values())
                numbers = [
                    float(value)
                    for value in values.elements()
                    if NUMBER_RE.fullmatch(value)
                ]
                blanks = len(sheet.rows) - values.total()
                counts = len(sheet.rows), blanks, len(values), len(numbers)
                min_max = min(numbers, default=None), max(numbers, default=None)
                top_value = max(sorted(values), key=values.get, default=None)
                yield file_id, sheet.name, name, *counts, *min_max, top_value


def collect_column_values(t):
    """Return all non-blank values, grouped by dataset type, spec sheet and spec column."""
    values_by_column = {}
    for d in datasets(t):
        for sheet in d.matched:
            for name in (column["column_name"] for column in sheet.spec.column_specs):
                column_values = values_by_column.setdefault(
                    (d.type, sheet.spec.sheet, name), []
                )
                column_values.extend(sheet.values(name).values())
    return {key: values for key, values in values_by_column.items() if values}


def column_distinct_estimates(t):
    return [(*key, len(values)) for key, values in collect_column_values(t).items()]


def frequent_bad_values(t):
    counts = Counter(strip(violation[-1]) for violation in check_schema(t))
    total = counts.total()
    return [
        (value, count, total) for value, count in counts.items() if 100 * count >= total
    ]


def is_before_training_cutoff(d):
    return d.file.landed_at.date() < date(2026, 5, 15)


def dataset_type_detect(t):
    for d in datasets(t):
        yield d.id, d.type, (
            "unlabelled"
            if not d.specs
            else "train" if is_before_training_cutoff(d) else "test"
        )


@for_all_datasets
def record_correction_risk(d):
    if d.sole("raw_data") and not is_before_training_cutoff(d):
        yield from ((key, key in d.corrected) for key in d.ids("raw_data"))


def validate_external(t):
    files = {file.file_id: file for file in t.dataset_files}
    for d, stop_reason, file_id in intake.triage_deliveries(t):
        if stop_reason or files[file_id].workbook is None:
            continue
        metadata = (
            d.delivery_id,
            d.issue_key,
            file_id,
            intake.resolve_dataset_type(t, d)[0],
        )
        if workbook_cells(files[file_id].workbook) is None:
            yield *metadata, "crashed", None, None, True
        else:
            has_min_rows = Counter(
                len(s.rows) >= 5 for s in open_dataset(t, files[file_id], "").sheets
            )
            outcome = "failed" if has_min_rows[False] else "passed"
            yield *metadata, outcome, has_min_rows[False], has_min_rows[True], False


def dataset_promote(t):
    parsers = {
        "integer": int,
        "decimal": float,
        "date": date.fromisoformat,
        "text": str,
    }
    bounds = {"integer": 2**63, "decimal": float("inf")}
    ordered = sorted(all_files(t), key=lambda d: (d.file.landed_at, d.id))
    latest_valid = {
        d.file.issue_key: d for d in ordered if not any(count_violations(d).values())
    }
    for key, d in latest_valid.items():
        for sheet in d.matched:
            is_promoted = sheet.spec.sheet == "clean_data" or sheet.spec.parent_column
            for column in sheet.spec.column_specs if is_promoted and sheet.rows else []:
                name, data_type = column["column_name"], column["data_type"]
                values = [
                    parsers[data_type](value) for value in sheet.values(name).values()
                ]
                values = [
                    v
                    for v in values
                    if data_type not in bounds or abs(v) < bounds[data_type]
                ]
                numbers = [float(v) for v in values if data_type in bounds] or [None]
                max_date = max(values, default=None) if data_type == "date" else None
                counts = len(sheet.rows), len(values), len(set(values))
                metadata = key, sheet.spec.sheet, name, d.id, d.type
                yield *metadata, *counts, min(numbers), max(numbers), max_date


def dataset_store(t):
    for file, d in zip(t.dataset_files, all_files(t)):
        logged_ids = {strip(entry.record_id) for entry in logs_by_file(t)[d.id]}
        for sheet, rows in zip(d.sheets, read_file_rows(t, file).values()):
            texts = [
                cell for cells in rows.values() for cell in cells if cell is not None
            ]
            size_stats = len(rows), max(rows), len(texts), sum(map(len, texts))
            record_counts = len(sheet.records), len(logged_ids & sheet.records.keys())
            yield d.id, sheet.name, sheet.spec and sheet.spec.sheet, *size_stats, *record_counts


def validate_incremental(t):
    first_id_by_content = {}
    for d in sorted(all_files(t), key=lambda d: d.id):
        rows = {
            (
                name,
                row_no,
                *itertools.dropwhile(lambda cell: cell is None, reversed(cells)),
            )
            for name, sheet in read_file_rows(t, d.file).items()
            for row_no, cells in sheet.items()
        }
        content = d.type, frozenset(rows), frozenset(d.changes.items())
        first_id = (
            first_id_by_content.setdefault(content, d.id)
            if d.sheets and d.specs
            else d.id
        )
        failed = +Counter(count_violations(d))
        result = failed.total(), ", ".join(sorted(failed)), not failed
        yield d.id, d.file.issue_key, first_id, first_id != d.id, *result


def find_copied_interviews(sheet, max_differing, min_shared):
    spec_columns = {column["column_name"] for column in sheet.spec.column_specs}
    columns = sorted(spec_columns & sheet.columns.keys() - {sheet.spec.key_column})
    ids = sorted(sheet.records, key=sheet.record_rows.get)
    codes = {None: 0}
    values = ([sheet.records[key][name] for name in columns] for key in ids)
    answers = np.array(
        [[codes.setdefault(v, len(codes)) for v in row] for row in values]
    )
    for idx, row in enumerate(answers):
        distances = (answers != row).sum(axis=1)
        candidates = np.flatnonzero(distances <= max_differing)
        shared_counts = ((answers[candidates] == row) & (row != 0)).sum(axis=1)
        if len(
            matches := candidates[(shared_counts >= min_shared) & (candidates != idx)]
        ):
            nearest = matches[distances[matches].argmin()]
            diff_columns = ",".join(
                itertools.compress(columns, answers[nearest] != row)
            )
            yield ids[idx], sheet.record_rows[ids[idx]], len(matches), ids[
                nearest
            ], diff_columns


def check_copied_interviews(t, max_differing=2, min_shared=5):
    for d, sheet in (
        (d, sheet) for d in all_files(t) for sheet in d.matching("clean_data")
    ):
        for near_duplicate in find_copied_interviews(sheet, max_differing, min_shared):
            yield d.id, sheet.name, *near_duplicate


def stored_record_checks(t):
    yield from (
        (*violation, None, None, None, None) for violation in check_cleaning_log(t)
    )
    for file_id, sheet, row_no, key, *duplicate_stats in check_unique(t):
        yield file_id, key, None, "repeated_key", None, None, None, sheet, row_no, *duplicate_stats


def worker_retries(t):
    workbooks = {file.file_id: file.workbook for file in t.dataset_files}
    messages = {
        delivery.delivery_id: delivery.message_id for delivery in t.queue_deliveries
    }
    for message_id, calls in group_by(
        validate_external(t), lambda call: messages[call[0]]
    ).items():
        _, issue_key, file_id, _, outcome, errors, *_ = min(calls)
        cells = workbook_cells(workbooks[file_id])
        for attempt in (1, 2, 3):
            metadata = message_id, attempt, issue_key, file_id
            if cells is not None and len(cells) <= 500 * attempt:
                yield *metadata, outcome, errors, "done"
                break
            failure_type = (
                "raised" if cells else "killed" if workbooks[file_id] else "timed_out"
            )
            yield *metadata, failure_type, None, "dead" if attempt == 3 else "retry"
