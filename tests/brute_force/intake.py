"""Brute-force reference implementations for webhook requests, queue deliveries, issues and forms."""

import functools
import re
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

from tests.brute_force.common import (
    MAX_FILE_BYTES,
    get_nested,
    group_by,
    parse_json_object,
    strip,
)

REPORT_PREFIX = "Validation_Report_"
FIELD_DEFAULTS = {
    "issue_key": "UNKNOWN",
    "project_key": "",
    "rcid": "",
    "dataset_type": "",
    "type_of_output": "",
    "type_of_programme": "",
    "secure_link": None,
    "force_revalidation": False,
}
BOOLEAN_VALUES = {
    **dict.fromkeys(["true", "t", "yes", "y", "on", "1", 1], True),
    **dict.fromkeys(["false", "f", "no", "n", "off", "0", 0], False),
}


def payload(body):
    parsed = parse_json_object(body)
    if parsed is None or "issue_key" not in parsed:
        return None
    fields = {
        name: parsed.get(name, default) for name, default in FIELD_DEFAULTS.items()
    }
    if isinstance(fields["dataset_type"], dict):
        fields["dataset_type"] = fields["dataset_type"].get("value")
    *texts, link, flag = fields.values()
    flag = flag.lower() if isinstance(flag, str) else flag
    if not all(isinstance(text, str) for text in texts) or not isinstance(
        link, str | None
    ):
        return None
    if isinstance(flag, list | dict) or flag not in BOOLEAN_VALUES:
        return None
    dataset_type = fields["dataset_type"].lower()
    return fields | {
        "dataset_type": dataset_type,
        "force_revalidation": BOOLEAN_VALUES[flag],
    }


def submission_normalize(t):
    for request in t.webhook_requests:
        fields = payload(request.body)
        yield request.request_id, bool(fields), *(
            fields or dict.fromkeys(FIELD_DEFAULTS)
        ).values()


def accepted(t):
    for request in t.webhook_requests:
        if request.key_valid and (fields := payload(request.body)):
            yield SimpleNamespace(**vars(request), **fields, fields=fields)


def webhook_intake(t):
    for request in t.webhook_requests:
        if not (fields := payload(request.body)):
            yield request.request_id, 422, None, None, None, None, None
        elif not request.key_valid:
            yield request.request_id, 401, fields["issue_key"], None, None, None, None
    for r in accepted(t):
        payload_values = (
            r.issue_key,
            r.dataset_type,
            r.secure_link,
            r.force_revalidation,
        )
        yield r.request_id, 202, *payload_values, r.fields


def submission_sink(t):
    return [
        (f"request-{r.request_id}", r.request_id, r.received_at, r.fields)
        for r in accepted(t)
    ]


def webhook_intake_stream(t):
    return [(r.request_id, r.received_at, *r.fields.values()) for r in accepted(t)]


def trigger_bursts_stream(t):
    for key, requests in group_by(accepted(t), lambda r: r.issue_key).items():
        bursts = []
        for request in sorted(requests, key=lambda r: r.received_at):
            gap = (
                request.received_at - bursts[-1][-1].received_at
                if bursts
                else timedelta.max
            )
            if gap > timedelta(minutes=5):
                bursts.append([])
            bursts[-1].append(request)
        for burst in bursts:
            if len(burst) > 1:
                forced_count = sum(r.force_revalidation for r in burst)
                yield key, burst[0].received_at, burst[-1].received_at, len(
                    burst
                ), forced_count


@functools.cache
def routed(t):
    deliveries = []
    for delivery in t.queue_deliveries:
        fields = payload(delivery.body)
        route = "exhausted" if (delivery.dequeue_count or 0) > 3 else "process"
        attrs = vars(delivery) | (fields or FIELD_DEFAULTS)
        deliveries.append(
            SimpleNamespace(**attrs, route=route if fields else "malformed")
        )
    return deliveries


def get_processable_deliveries(t):
    return [d for d in routed(t) if d.route == "process"]


def message_route(t):
    return [
        (d.delivery_id, d.message_id, d.dequeue_count, d.route, d.issue_key)
        for d in routed(t)
    ]


def submission_source(t):
    for d in t.queue_deliveries:
        if fields := payload(d.body):
            yield d.delivery_id, d.message_id, d.dequeue_count, *fields.values()


def dead_letter_sink(t):
    errors = {
        "malformed": ("ValueError", "Malformed JSON payload"),
        "exhausted": ("RuntimeError", "Exceeded 3 retries"),
    }
    for d in routed(t):
        if d.route in errors:
            metadata = d.delivery_id, d.message_id, d.dequeue_count, d.delivered_at
            payload_values = (
                d.issue_key,
                d.dataset_type,
                d.secure_link,
                d.force_revalidation,
            )
            yield *metadata, *errors[d.route], *payload_values, d.body


def attempt_ledger(t):
    for message_id, attempts in group_by(
        t.queue_deliveries, lambda d: d.message_id
    ).items():
        results = [d.attempt_ok for d in attempts]
        failures = results.count(False)
        successes = results.count(True)
        status = "done" if successes else "dead" if failures >= 3 else "retry"
        last_delivered_at = max(d.delivered_at for d in attempts)
        yield message_id, len(attempts), failures, successes, status, last_delivered_at


def fetch_order(snapshot):
    return snapshot.fetched_at, snapshot.snapshot_id


@functools.cache
def current(t):
    return {s.issue_key: s for s in sorted(t.issue_snapshots, key=fetch_order)}


def issue_id(t, issue_key):
    return getattr(current(t).get(issue_key), "issue_id", None)


def attachments(snapshot):
    return [
        item or {}
        for item in get_nested(snapshot and snapshot.issue_fields, "attachments") or []
    ]


def roles(snapshot, attachment):
    name = attachment.get("filename") or ""
    is_report = REPORT_PREFIX + snapshot.issue_key in name
    is_workbook = name.endswith(".xlsx")
    return (
        is_report,
        is_workbook and not is_report,
        is_workbook and not name.startswith(REPORT_PREFIX),
    )


def parse_upload_time(text):
    time_pattern = r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)?"
    if not re.fullmatch(
        rf"\d{{8}}|\d{{4}}-\d\d-\d\d({time_pattern})?", text or "", re.ASCII
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def get_latest_upload_times(snapshot):
    reports = [a for a in attachments(snapshot) if roles(snapshot, a)[0]]
    datasets = [a for a in attachments(snapshot) if roles(snapshot, a)[1]]
    latest_times = [
        max(
            filter(None, (parse_upload_time(a["created"]) for a in group)), default=None
        )
        for group in (reports, datasets)
    ]
    return bool(reports), bool(datasets), *latest_times


def guard(snapshot, forced=False):
    has_report, has_dataset, report_at, dataset_at = get_latest_upload_times(snapshot)
    if forced or not has_report:
        return "forced" if forced else "no_report", False
    if not has_dataset:
        return "report_only", True
    if report_at and (not dataset_at or report_at > dataset_at):
        return "report_newer", True
    return "report_stale", False


def issue_snapshot_merge(t):
    for key, snapshots in group_by(t.issue_snapshots, lambda s: s.issue_key).items():
        s = current(t)[key]
        details = get_nested(s.issue_fields, "summary"), get_nested(
            s.issue_fields, "project", "project_key"
        )
        attachment_count = None if s.issue_fields is None else len(attachments(s))
        first_fetched_at = min(snapshot.fetched_at for snapshot in snapshots)
        yield key, s.snapshot_id, s.fetched_at, s.issue_id, *details, attachment_count, first_fetched_at


def issue_lookup(t):
    for d in get_processable_deliveries(t):
        resolved_id = issue_id(t, d.issue_key)
        yield d.delivery_id, d.issue_key, resolved_id, resolved_id is not None


def attachment_scan(t):
    for key, s in current(t).items():
        for pos, a in enumerate(attachments(s)):
            metadata = map(
                a.get, ("attachment_id", "filename", "url", "created", "size_bytes")
            )
            yield key, pos, "listed", *metadata, get_nested(a, "author", "account_id")
        if not attachments(s):
            yield key, -1, "unknown" if s.issue_fields is None else "empty", *[None] * 6


def attachment_classify(t):
    for key, s in current(t).items():
        for pos, a in enumerate(attachments(s)):
            yield key, pos, a.get("filename"), *roles(s, a)


def latest_dataset(t):
    for key, s in current(t).items():
        candidates = [
            (pos, a) for pos, a in enumerate(attachments(s)) if roles(s, a)[2]
        ]
        if candidates:
            timestamped = [
                item for item in candidates if item[1]["created"] is not None
            ]
            pos, a = max(
                timestamped, key=lambda item: item[1]["created"], default=candidates[0]
            )
            yield key, pos, a["attachment_id"], a["filename"], a["url"], a[
                "created"
            ], len(candidates)


def latest_timestamps(t):
    return [(key, *get_latest_upload_times(s)) for key, s in current(t).items()]


def freshness_stream(t):
    return [
        (key, s.snapshot_id, *get_latest_upload_times(s), guard(s)[1])
        for key, s in current(t).items()
    ]


def freshness_guard(t):
    for d in get_processable_deliveries(t):
        yield d.delivery_id, d.issue_key, *guard(
            current(t).get(d.issue_key), d.force_revalidation
        )


def guard_replay(t):
    history = group_by(t.issue_snapshots, lambda s: s.issue_key)
    for d in get_processable_deliveries(t):
        prior_snapshots = [
            s for s in history[d.issue_key] if s.fetched_at <= d.delivered_at
        ]
        as_of = max(prior_snapshots, key=fetch_order, default=None)
        skip_flags = [
            guard(s, d.force_revalidation)[1]
            for s in (as_of, current(t).get(d.issue_key))
        ]
        yield d.delivery_id, d.issue_key, as_of and as_of.snapshot_id, *skip_flags


def recent_issues(t):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    start = datetime(2026, 6, 1, tzinfo=UTC)
    updates = [
        (-(get_nested(s.issue_fields, "updated") or 0), key)
        for key, s in current(t).items()
    ]
    for rank, (negated_ms, key) in enumerate(sorted(updates)[:10], 1):
        s, updated_at = current(t)[key], epoch - timedelta(milliseconds=negated_ms)
        if updated_at >= start:
            names = [(a.get("filename") or "").lower() for a in attachments(s)]
            details = s.issue_fields["summary"], get_nested(
                s.issue_fields, "project", "project_key"
            )
            yield rank, key, updated_at, *details, any(
                n.endswith((".xlsx", ".xls")) for n in names
            )


def get_request_forms(t):
    return [form for form in t.issue_forms if form.form_pos == 0 and form.submitted]


def first_form(t):
    return [
        (f.issue_id, f.form_id, f.form_name, f.updated) for f in get_request_forms(t)
    ]


def questions(t):
    for form in get_request_forms(t):
        document = parse_json_object(form.form_json)
        for pos, (qid, question) in enumerate(
            (get_nested(document, "design", "questions") or {}).items()
        ):
            answer = get_nested(document, "state", "answers", qid)
            labels = {
                c.get("id"): strip(c.get("label"))
                for c in get_nested(question, "choices") or []
            }
            selected = [
                (choice, labels.get(choice))
                for choice in get_nested(answer, "choices") or []
            ]
            yield form.issue_id, pos, qid, question, selected, get_nested(
                answer, "text"
            )


def choice_labels(t):
    for issue, pos, _, _, selected, _ in questions(t):
        yield from (
            (issue, pos, choice_pos, *choice)
            for choice_pos, choice in enumerate(selected)
        )


def form_answers(t):
    for issue, pos, qid, question, selected, free_text in questions(t):
        if text := (
            ", ".join(label for _, label in selected if label)
            if selected
            else strip(free_text)
        ):
            names = [
                get_nested(question, name) or "" for name in ("label", "questionKey")
            ]
            yield issue, pos, qid, *names, text


@functools.cache
def answers_by_issue(t):
    index = {form.issue_id: {} for form in t.issue_forms}
    for issue, _, _, label, question_key, text in form_answers(t):
        index[issue].update({key: text for key in (label, question_key) if key})
    return index


def answer_index(t):
    for issue, answers in answers_by_issue(t).items():
        yield from (
            (issue, key, text, pos) for pos, (key, text) in enumerate(answers.items())
        )


def context(t, issue):
    def find_answers(*phrases):
        answers = answers_by_issue(t).get(issue, {}).items()
        return [
            text
            for key, text in answers
            if any(phrase in key.lower() for phrase in phrases)
        ]

    def last_or_none(values):
        return values[-1] if values else None

    raw_type = last_or_none([text.lower() for text in find_answers("dataset type")])
    links = [
        text
        for text in find_answers("link to the resource", "repository")
        if text.startswith("http")
    ]
    return SimpleNamespace(
        page_url=next(iter(find_answers("data repository")), None),
        form_type=next(
            (name for name in ("jmmi", "msna", "esnfi") if name in (raw_type or "")),
            raw_type,
        ),
        resource_url=last_or_none(links),
        action=last_or_none(find_answers("published or archived")),
    )


def form_context(t):
    return [(issue, *vars(context(t, issue)).values()) for issue in answers_by_issue(t)]


def resolve_dataset_type(t, delivery):
    if form_type := context(t, issue_id(t, delivery.issue_key)).form_type:
        return form_type, "form"
    if strip(delivery.dataset_type):
        return delivery.dataset_type, "payload"
    suffix = "_dataset" if "dataset" in delivery.type_of_output.lower() else "_analysis"
    return delivery.type_of_programme.lower() + suffix, "programme"


def dataset_type_resolve(t):
    return [
        (d.delivery_id, d.issue_key, *resolve_dataset_type(t, d))
        for d in get_processable_deliveries(t)
    ]


def screen_url(link):
    scheme, separator, rest = link.partition("://")
    if not separator or not re.fullmatch(r"[A-Za-z][A-Za-z0-9+.\-]*", scheme):
        scheme = rest = ""
    authority = re.split("[/?#]", rest)[0]
    allowed = scheme.lower() == "https" and authority in (
        "repo.example",
        "share.example",
    )
    return scheme.lower(), authority, allowed, re.split("[?#]", link)[0]


def url_screen(t):
    links = {f.url for f in t.dataset_files} | {
        d.secure_link for d in routed(t) if d.secure_link
    }
    return [(link, *screen_url(link)) for link in links]


def link_extract(t):
    for page in t.resource_pages:
        is_ok = page.http_status is not None and page.http_status < 400
        tokens = (page.html or "").split('"') if is_ok else []
        links = [
            quoted
            for prefix, quoted in zip(tokens, tokens[1:-1], strict=False)
            if prefix.endswith("href=")
            if re.fullmatch(r"(?s)https://repo\.example/.+\.xlsx?", quoted)
        ]
        yield page.page_url, *(
            (links[0], links[0].split("/")[-1]) if links else (None, None)
        )


def source_resolve(t):
    fetched = [file for file in t.dataset_files if file.size_bytes is not None]
    files = {file.url: file for file in fetched if file.size_bytes <= MAX_FILE_BYTES}
    latest_attachments = {
        key: (url, name) for key, _, _, name, url, _, _ in latest_dataset(t)
    }
    pages = {url: (link, name) for url, link, name in link_extract(t)}
    for d in get_processable_deliveries(t):
        if (issue := issue_id(t, d.issue_key)) is None:
            continue
        candidates = [
            ("attachment", *latest_attachments.get(d.issue_key, (None, None))),
            ("page", *pages.get(context(t, issue).page_url, (None, None))),
            ("secure_link", d.secure_link, "secure_dataset.xlsx"),
        ]
        valid_sources = [
            (source_type, files[url].file_id, name)
            for source_type, url, name in candidates
            if url in files and (source_type == "attachment" or screen_url(url)[2])
        ]
        yield d.delivery_id, d.issue_key, *next(
            iter(valid_sources), ("none", None, None)
        )


def triage_deliveries(t):
    """Yield `(delivery, stop_reason, file_id)`; the reason is None if it reaches validation."""
    skipped = {delivery_id for delivery_id, _, _, skip in freshness_guard(t) if skip}
    files = {
        delivery_id: file_id for delivery_id, _, _, file_id, _ in source_resolve(t)
    }
    for d in routed(t):
        stop_rules = [
            (d.route != "process", d.route),
            (d.delivery_id in skipped, "skipped"),
            (d.delivery_id not in files, "unknown_issue"),
            (files.get(d.delivery_id) is None, "no_dataset"),
        ]
        yield d, next(
            (reason for applies, reason in stop_rules if applies), None
        ), files.get(d.delivery_id)


def failure_notices(t):
    notices = {}
    for d, stop_reason, _ in sorted(
        triage_deliveries(t), key=lambda x: (x[0].delivered_at, x[0].delivery_id)
    ):
        if stop_reason in ("malformed", "exhausted"):
            text = f"Validation failed after {d.dequeue_count} attempts."
            notices.setdefault(
                (d.message_id, "gave_up"), (d.delivery_id, d.issue_key, text)
            )
        elif stop_reason == "no_dataset":
            text = "Failed to download dataset. No valid Excel attachment or repository link found."
            notices.setdefault(
                (d.message_id, stop_reason), (d.delivery_id, d.issue_key, text)
            )
    return [(*key, *notice) for key, notice in notices.items()]


def run_audit(t):
    stages = [
        ("parse", "malformed", "CRITICAL", "ValueError"),
        ("retries", "exhausted", "CRITICAL", "RuntimeError"),
        ("guard", "skipped", "WARNING", None),
        ("lookup", "unknown_issue", "ERROR", "ValueError"),
        ("resolve", "no_dataset", "ERROR", "DatasetResolutionError"),
        ("validate", "", None, None),
        ("publish", "", None, None),
    ]
    for d, stop_reason, _ in triage_deliveries(t):
        for stage_no, (stage, cause, level, error) in enumerate(stages, 1):
            if cause == stop_reason:
                yield d.delivery_id, stage_no, stage, d.issue_key, level, error
                break
            yield d.delivery_id, stage_no, stage, d.issue_key, "INFO", None


def dead_letter_redrive(t):
    deliveries = sorted(routed(t), key=lambda d: (d.delivered_at, d.delivery_id))
    latest_dead_letters = {d.message_id: d for d in deliveries if d.route != "process"}
    done_ids = {
        message_id
        for message_id, *_, status, _ in attempt_ledger(t)
        if status == "done"
    }
    redrive_tables = type(t)(t.folder)
    redrive_tables.queue_deliveries = [
        SimpleNamespace(**vars(d) | {"dequeue_count": 1})
        for d in latest_dead_letters.values()
    ]
    for d in redrive_tables.queue_deliveries:
        del d.route
    for d, stop_reason, file_id in triage_deliveries(redrive_tables):
        stop_reason = (
            "done"
            if stop_reason != "malformed" and d.message_id in done_ids
            else stop_reason
        )
        outcome = (
            (stop_reason, None, None)
            if stop_reason
            else ("requeued", file_id, payload(d.body))
        )
        yield d.message_id, d.delivery_id, d.issue_key, *outcome
