"""Reference implementations of the queries derived from validator responses."""

import functools
import itertools
import json
import re
import statistics
from collections import Counter
from datetime import date, timedelta
from types import SimpleNamespace

from tests.brute_force import intake
from tests.brute_force.common import (
    MAX_FILE_BYTES,
    get_nested,
    group_by,
    parse_json_object,
    str_or_none,
)

MAX_DETAIL_ROWS = 50_000
BUCKETS = ["admin_errors", "errors", "warnings", "info", "admin_info", "passed"]
METADATA_FIELDS = [
    "dataset_type",
    "validation_date",
    "file_name",
    "validator_version",
    "spec_version",
]
TEXT_FIELDS = ["message", "severity", "sheet_name", "column_name"]
HEADERS = ("Severity", "Rule", "Sheet Name", "Column Name", "Message")
TRUNCATION_MESSAGE = "Detailed findings have been truncated to the first 50000 rows."
UNREADABLE_FINDING = {
    "rule": "SCHEMA_MISMATCH",
    "severity": "ADMIN",
    "message": "Unreadable validator response",
}


class RawNumber(str):
    """A JSON number that preserves its original text representation."""


def get_bucket_value(obj, bucket, default=None):
    singular = bucket[:-1] if bucket in BUCKETS[:3] else bucket
    return obj.get(bucket, obj.get(singular, default))


def matches_strict_schema(document):
    def is_counter(value):
        return type(value) is bool or (
            type(value) is RawNumber and value.lstrip("-").isdigit()
        )

    def is_finding(item):
        return (
            all(
                type(get_nested(item, name)) is str
                for name in ("rule", "message", "severity")
            )
            and all(
                item.get(name) is None or type(item[name]) is str
                for name in TEXT_FIELDS[2:]
            )
            and isinstance(item.get("details"), dict | None)
        )

    bucket_values = [get_bucket_value(document, bucket, []) for bucket in BUCKETS]
    return (
        type(document.get("success")) is bool
        and isinstance(document.get("summary"), dict)
        and all(
            is_counter(get_bucket_value(document["summary"], bucket))
            for bucket in BUCKETS
        )
        and all(
            type(get_nested(document, "metadata", name)) is str
            for name in METADATA_FIELDS
        )
        and all(
            isinstance(items, list) and all(map(is_finding, items))
            for items in bucket_values
        )
    )


def read_run(row):
    run = SimpleNamespace(**vars(row), findings=[])
    document = parse_json_object(
        row.response, parse_int=RawNumber, parse_float=RawNumber
    )
    run.tier = (
        "broken"
        if document is None
        else "strict" if matches_strict_schema(document) else "tolerant"
    )
    if document is None:
        metadata = {"dataset_type": row.dataset_type}
        document = {
            "success": False,
            "admin_errors": [UNREADABLE_FINDING],
            "metadata": metadata,
        }
    run.success = document["success"] if type(document.get("success")) is bool else None
    run.metadata = [
        str_or_none(get_nested(document, "metadata", name)) for name in METADATA_FIELDS
    ]
    for bucket in BUCKETS:
        items = get_bucket_value(document, bucket)
        objects = (
            [item for item in items if isinstance(item, dict)]
            if isinstance(items, list)
            else []
        )
        for seq, item in enumerate(objects):
            text_fields = {name: str_or_none(item.get(name)) for name in TEXT_FIELDS}
            details = item["details"] if isinstance(item.get("details"), dict) else None
            rule = str_or_none(item.get("rule")) or ""
            finding = SimpleNamespace(
                bucket=bucket, seq=seq, rule=rule, **text_fields, details=details
            )
            run.findings.append(finding)
    run.exported = [f for f in run.findings if f.bucket in BUCKETS[:4]]
    run.failures = Counter(f.rule for f in run.findings if f.bucket in BUCKETS[:2])
    run.report_name = f"Validation_Report_{row.issue_key}.xlsx"
    return run


@functools.cache
def runs(t):
    return sorted(
        map(read_run, t.validator_responses), key=lambda r: (r.finished_at, r.run_id)
    )


def group_runs_by_ticket(t):
    return group_by(runs(t), lambda r: r.issue_key)


def for_all_runs(rows_of):
    return lambda t: [(run.run_id, *row) for run in runs(t) for row in rows_of(run)]


def to_compact_json(value):
    if isinstance(value, dict):
        return "{%s}" % ",".join(
            to_compact_json(key) + ":" + to_compact_json(item)
            for key, item in value.items()
        )
    if isinstance(value, list):
        return "[%s]" % ",".join(to_compact_json(item) for item in value)
    return value if type(value) is RawNumber else json.dumps(value, ensure_ascii=False)


@for_all_runs
def response_ingest(run):
    yield run.issue_key, run.tier, run.success, *run.metadata


@for_all_runs
def response_normalize(run):
    if run.tier != "broken":
        yield run.success, *run.metadata, len(run.findings)


@for_all_runs
def response_fallback(run):
    if run.tier != "strict":
        yield run.tier, run.success, len(run.findings)


@for_all_runs
def response_findings(run):
    for finding in run.findings:
        *scalar_fields, details = vars(finding).values()
        yield *scalar_fields, json.loads(to_compact_json(details))


@for_all_runs
def findings_union(run):
    return [
        (position, f.bucket, f.seq, f.rule) for position, f in enumerate(run.exported)
    ]


@for_all_runs
def run_summary(run):
    counts = Counter(f.bucket for f in run.findings)
    computed_success = not run.failures
    yield *(
        counts[bucket] for bucket in BUCKETS
    ), computed_success, run.success, computed_success == run.success


def rule_table(run):
    labels = {"errors": "Error", "admin_errors": "Error", "warnings": "Warning"}
    counts = Counter(
        (b, f.rule, labels[b]) for b in labels for f in run.findings if f.bucket == b
    )
    return [
        (*key, count, row_no) for row_no, (key, count) in enumerate(counts.items(), 1)
    ]


def get_cleanly_passed_rules(run):
    passed = {f.rule for f in run.findings if f.bucket == "passed"}
    return sorted(passed - {row[1] for row in rule_table(run)})


rule_counts = for_all_runs(rule_table)
passed_except = for_all_runs(lambda run: zip(get_cleanly_passed_rules(run)))
passed_digest = for_all_runs(
    lambda run: [
        (len(get_cleanly_passed_rules(run)), ", ".join(get_cleanly_passed_rules(run)))
    ]
)


def expand_findings(run):
    """Yield each expandable finding with its column names, detail rows and row offset."""

    def format_cell(value, null_text):
        if isinstance(value, list | dict):
            return to_compact_json(value)
        return null_text if value is None else str(value)

    offset = 0
    for finding in run.exported:
        values = (finding.details or {}).values()
        if any(isinstance(value, list) for value in values):
            columns = [
                (
                    [format_cell(item, "") for item in value]
                    if isinstance(value, list)
                    else [format_cell(value, "None")]
                )
                for value in values
            ]
            try:
                names, rows = list(finding.details), list(zip(*columns, strict=True))
            except ValueError:
                names, rows = ["details"], [(to_compact_json(finding.details),)]
            yield finding, names, rows, offset
            offset += len(rows)


def is_truncated(run):
    return any(
        offset + max(len(rows), 1) > MAX_DETAIL_ROWS
        for _, _, rows, offset in expand_findings(run)
    )


@for_all_runs
def detail_explode(run):
    for f, names, rows, _ in expand_findings(run):
        for row_no, col_no, text in enumerate_cells(rows, first_row=1):
            yield f.bucket, f.seq, f.rule, row_no, col_no, names[col_no - 1], text


def enumerate_cells(rows, first_row):
    for row_no, row in enumerate(rows, first_row):
        yield from ((row_no, col_no, text) for col_no, text in enumerate(row, 1))


@for_all_runs
def detail_budget(run):
    truncated = is_truncated(run)
    for f, _, rows, offset in expand_findings(run):
        retained_count = max(0, min(len(rows), MAX_DETAIL_ROWS - offset))
        yield f.bucket, f.seq, f.rule, len(rows), offset, retained_count, truncated


def build_detail_tables(run):
    """Return the detail rows for each rule, starting with a header row."""
    headers, records = {}, {}
    for finding, names, rows, offset in expand_findings(run):
        if offset < MAX_DETAIL_ROWS:
            headers.setdefault(finding.rule, {}).update(zip(names, names, strict=True))
            retained = [
                dict(zip(names, row, strict=True))
                for row in rows[: MAX_DETAIL_ROWS - offset]
            ]
            records.setdefault(finding.rule, []).extend(retained)
    return {
        rule: [
            [record.get(name) for name in header] for record in [header, *records[rule]]
        ]
        for rule, header in headers.items()
    }


@for_all_runs
def detail_union(run):
    for rule, rows in build_detail_tables(run).items():
        for row_no, col_no, text in enumerate_cells(rows, first_row=0):
            yield rule, row_no, col_no, rows[0][col_no - 1], text


@for_all_runs
def detail_wide(run):
    header, *rows = build_detail_tables(run).get("Mandatory", [[]])
    for row_no, row in enumerate(rows, 1):
        record = dict(zip(header, row, strict=True))
        yield row_no, *map(record.get, ("row", "uuid", "value", "expected", "details"))


def build_detail_tab_names(rules):
    names = []
    for rule in rules:
        stem = re.sub(r"[\[\]:*?/\\']", "", "Details - " + rule)
        suffixes = itertools.chain(
            [""], (f"_{number}" for number in itertools.count(1))
        )
        candidates = (stem[: 31 - len(suffix)] + suffix for suffix in suffixes)
        names.append(
            next(
                name for name in candidates if name.lower() not in map(str.lower, names)
            )
        )
    return names


@for_all_runs
def sheet_names(run):
    rules = list(build_detail_tables(run))
    return zip(rules, itertools.count(1), build_detail_tab_names(rules))


def build_summary_lines(run):
    notice = (
        [("WARNING", "Export Truncated", "", "", TRUNCATION_MESSAGE)]
        if is_truncated(run)
        else []
    )
    lines = [
        (f.severity, f.rule, f.sheet_name or "", f.column_name or "", f.message)
        for f in run.exported
    ]
    return notice + lines


@for_all_runs
def finding_summary(run):
    return [(row_no, *line) for row_no, line in enumerate(build_summary_lines(run), 1)]


@for_all_runs
def truncation_notice(run):
    if is_truncated(run):
        yield "WARNING", "Export Truncated", TRUNCATION_MESSAGE


def build_cover_text(run):
    _, validation_date, file_name, validator_version, spec_version = (
        "unknown" if v is None else v for v in run.metadata
    )
    return (
        f"Details\nFile Name: {run.report_name}\nDataset file: {file_name}\nValidation Date: {validation_date}\n"
        f"Service Version: unknown\nValidator Version: {validator_version}\nSpec Version: {spec_version}"
    )


report_cover = for_all_runs(lambda run: [(run.report_name, build_cover_text(run))])


def report(run):
    """Return the rows of each report sheet, keyed by tab name."""
    summary = {"Validation Summary": [HEADERS, *build_summary_lines(run)]}
    if not run.exported:
        return summary
    tables = build_detail_tables(run)
    details = dict(zip(build_detail_tab_names(tables), tables.values(), strict=True))
    notice = {
        "Detailed Findings": [["Notice"], ["No detailed row-level findings generated."]]
    }
    return {"read_me": [[build_cover_text(run)]], **summary, **(details or notice)}


@for_all_runs
def report_tables(run):
    for sheet_no, (name, rows) in enumerate(report(run).items(), 1):
        cells = enumerate_cells(rows, first_row=1 if name == "read_me" else 0)
        yield from ((sheet_no, name, *cell) for cell in cells)


@for_all_runs
def workbook_export(run):
    sheets = report(run)
    texts = [text for rows in sheets.values() for row in rows for text in row if text]
    data_row_count = sum(
        len(rows) - (name != "read_me") for name, rows in sheets.items()
    )
    yield run.report_name, "/".join(sheets), data_row_count, len(texts), sum(
        map(len, texts)
    )


@for_all_runs
def doc_links(run):
    if not run.success:
        yield 1, "User guide", "https://docs.example/guide"
        yield 2, "Common errors", "https://docs.example/errors"
        if "jmmi" in (run.metadata[0] or ""):
            yield 3, "Market template", "https://docs.example/market"


def route(t, run):
    desk_ids = {desk.project_key: desk.desk_id for desk in t.service_desks}
    if (run.report_bytes or 0) > MAX_FILE_BYTES:
        return "oversize", None, f"{run.report_bytes / 2**20:.1f}"
    if run.project_key and run.project_key in desk_ids and run.portal_up:
        return "portal", desk_ids[run.project_key], None
    return "standard" if run.standard_up else "failed", None, None


def publish_route(t):
    return [(run.run_id, run.issue_key, *route(t, run)) for run in runs(t)]


def desk_lookup(t):
    desk_ids = {desk.project_key: desk.desk_id for desk in t.service_desks}
    return [
        (run.run_id, run.project_key, desk_ids.get(run.project_key)) for run in runs(t)
    ]


def comment_document(t):
    for run in runs(t):
        context = intake.context(t, intake.issue_id(t, run.issue_key))
        blocks = [
            "status,context",
            "rules" if rule_table(run) else "",
            "passed,next" if run.success else "passed,fix,links",
            "divider,footer",
            "oversize" if route(t, run)[0] == "oversize" else "",
        ]
        yield (
            run.run_id,
            run.issue_key,
            "PASSED" if run.success else "FAILED",
            context.action or "Archive/Publish (Standard)",
            context.resource_url or "Not Provided (No link specified)",
            (run.dataset_type or "").upper() or "Unknown",
            ",".join(filter(None, blocks)),
        )


def publish_outbox(t):
    for run in runs(t):
        yield "comment", str(run.run_id), run.issue_key, None, None, None
        route_name, desk_id, _ = route(t, run)
        if route_name in ("portal", "standard"):
            yield "report", str(
                run.run_id
            ), run.issue_key, route_name, desk_id, run.report_name
    for message_id, kind, _, issue_key, _ in intake.failure_notices(t):
        yield kind, message_id, issue_key, None, None, None


def issue_status_upsert(t):
    for issue_key, ticket_runs in group_runs_by_ticket(t).items():
        latest = ticket_runs[-1]
        passed_at = max((r.finished_at for r in ticket_runs if r.success), default=None)
        yield issue_key, latest.run_id, latest.finished_at, latest.success, latest.tier, len(
            ticket_runs
        ), passed_at


def revalidation_backfill(t):
    def parse_spec_version(run):
        text = run.metadata[4] or ""
        is_valid = re.fullmatch(r"([0-9]{1,9}\.){3}", text + ".")
        return [*map(int, text.split("."))] if is_valid else []

    runs_by_type = group_by(runs(t), lambda r: r.metadata[0])
    latest_versions = {
        name: max(map(parse_spec_version, group))
        for name, group in runs_by_type.items()
        if name is not None
    }
    for issue_key, (*_, latest_run) in group_runs_by_ticket(t).items():
        dataset_type = latest_run.metadata[0]
        if parse_spec_version(latest_run) < latest_versions.get(dataset_type, []):
            payload = {
                "issue_key": issue_key,
                "dataset_type": dataset_type,
                "force_revalidation": True,
            }
            versions = latest_run.metadata[4], ".".join(
                map(str, latest_versions[dataset_type])
            )
            yield issue_key, latest_run.run_id, dataset_type, *versions, intake.FIELD_DEFAULTS | payload


def rule_totals_stream(t):
    run_findings = [
        (r, f) for r in runs(t) for f in r.findings if f.bucket in BUCKETS[:3]
    ]
    daily_groups = group_by(
        run_findings,
        lambda pair: (pair[0].finished_at.date(), pair[1].bucket, pair[1].rule),
    )
    return [
        (*key, len(pairs), len({r.run_id for r, _ in pairs}))
        for key, pairs in daily_groups.items()
    ]


def rule_failure_trends(t):
    def get_week_key(run):
        day = run.finished_at.date()
        return day - timedelta(days=day.weekday()), run.dataset_type or ""

    runs_by_week = dict(group_by(runs(t), get_week_key))
    for (week_start, dataset_type), week_runs in runs_by_week.items():
        counts = Counter(rule for run in week_runs for rule in run.failures)
        previous_runs = runs_by_week.get((week_start - timedelta(days=7), dataset_type))
        for rule, count in counts.items():
            rank = 1 + sum(other > count for other in counts.values())
            previous_rate = previous_runs and sum(
                rule in run.failures for run in previous_runs
            ) / len(previous_runs)
            yield week_start, dataset_type, rule, count, len(week_runs), count / len(
                week_runs
            ), rank, previous_rate


def resubmission_diff(t):
    for issue_key, ticket_runs in group_runs_by_ticket(t).items():
        for previous_run, run in itertools.pairwise(
            r for r in ticket_runs if r.tier != "broken"
        ):
            for rule in previous_run.failures | run.failures:
                previous_count = previous_run.failures[rule]
                current_count = run.failures[rule]
                change_type = (
                    "fixed"
                    if not current_count
                    else "new" if not previous_count else "persisting"
                )
                yield run.run_id, rule, issue_key, previous_run.run_id, previous_count, current_count, change_type


def time_to_pass(t):
    cohorts = group_by(
        group_runs_by_ticket(t).values(),
        lambda ticket_runs: ticket_runs[0].finished_at.date().replace(day=1),
    )
    for month, tickets in cohorts.items():
        open_tickets, cumulative_passed = tickets, 0
        for attempt in itertools.count(1):
            if not (
                open_tickets := [
                    ticket_runs
                    for ticket_runs in open_tickets
                    if len(ticket_runs) >= attempt
                ]
            ):
                break
            hours_to_pass = [
                (ticket_runs[attempt - 1].finished_at - ticket_runs[0].finished_at)
                / timedelta(hours=1)
                for ticket_runs in open_tickets
                if ticket_runs[attempt - 1].success
            ]
            cumulative_passed += len(hours_to_pass)
            median = statistics.median(hours_to_pass) if hours_to_pass else None
            yield month, attempt, len(open_tickets), len(
                hours_to_pass
            ), cumulative_passed / len(tickets), median
            open_tickets = [
                ticket_runs
                for ticket_runs in open_tickets
                if not ticket_runs[attempt - 1].success
            ]


def project_scorecard(t):
    grains = {
        "project_month": lambda r: (r.project_key or "", f"{r.finished_at:%Y-%m}"),
        "project": lambda r: (r.project_key or "", ""),
        "all": lambda r: ("", ""),
    }
    for grain, key_func in grains.items():
        for key, group in group_by(runs(t), key_func).items():
            passed = sum(r.success is True for r in group)
            tickets = {r.issue_key for r in group}
            errors = sum(r.failures.total() for r in group)
            undelivered = sum(route(t, r)[0] in ("oversize", "failed") for r in group)
            yield grain, *key, len(group), len(tickets), passed, passed / len(
                group
            ), errors, undelivered


def failing_rule_sets(t):
    baskets = [set(run.failures) for run in runs(t) if run.failures]

    def find_frequent_itemsets(prefix, prefix_baskets, rules):
        for index, rule in enumerate(rules):
            matching = [basket for basket in prefix_baskets if rule in basket]
            if len(matching) >= 2 and 100 * len(matching) >= len(baskets):
                itemset = [*prefix, rule]
                yield " + ".join(itemset), len(itemset), len(matching), len(
                    matching
                ) / len(baskets)
                yield from find_frequent_itemsets(itemset, matching, rules[index + 1 :])

    return find_frequent_itemsets([], baskets, sorted(set().union(*baskets)))


def request_turnaround(t):
    runs_by_ticket = group_runs_by_ticket(t)
    for request in intake.accepted(t):
        turnarounds = [
            (
                run.run_id,
                (run.finished_at - request.received_at) // timedelta(milliseconds=1),
            )
            for run in runs_by_ticket[request.issue_key]
            if run.finished_at >= request.received_at
        ]
        yield request.request_id, request.issue_key, *next(
            iter(turnarounds), (None, None)
        )


def run_failure_risk(t):
    for issue_key, ticket_runs in group_runs_by_ticket(t).items():
        for attempt, run in enumerate(ticket_runs, 1):
            if run.finished_at.date() >= date(2026, 5, 15):
                yield run.run_id, issue_key, attempt, not run.success


def ticket_transitions(t):
    for issue_key, ticket_runs in group_runs_by_ticket(t).items():
        intervals = []
        for run in sorted(ticket_runs, key=lambda run: (run.finished_at, run.run_id)):
            status = "Approved" if run.success else "Needs Revision"
            previous_status = intervals[-1][2] if intervals else None
            if status != previous_status:
                if intervals:
                    intervals[-1][5] = run.finished_at
                intervals.append(
                    [
                        issue_key,
                        run.run_id,
                        status,
                        previous_status,
                        run.finished_at,
                        None,
                        0,
                    ]
                )
            intervals[-1][6] += 1
        yield from map(tuple, intervals)


def upload_settlement_stream(t):
    desk_ids = {desk.project_key: desk.desk_id for desk in t.service_desks}
    states = {True: "accepted", False: "refused", None: "timed_out"}
    for run in t.validator_responses:
        items = []
        if (run.report_bytes or 0) <= MAX_FILE_BYTES:
            if run.project_key in desk_ids:
                items.append(
                    ("portal", desk_ids[run.project_key], states[run.portal_up])
                )
            if not (items and run.portal_up):
                items.append(("standard", None, states[run.standard_up]))
        is_held = ("standard", None, "timed_out") in items
        items.append(("comment", None, "held" if is_held else "released"))
        for item_no, (item, desk_id, state) in enumerate(items, 1):
            yield run.run_id, item, item_no, run.issue_key, desk_id, state
