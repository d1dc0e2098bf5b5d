"""Reference implementations of the service log and queue backlog queries."""

import functools
import itertools
import re
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

from tests.brute_force.common import group_by, parse_json_object, str_or_none

STANDARD_LOG_FIELDS = ("timestamp", "level", "logger", "message")
HOUR = timedelta(hours=1)
MILLISECOND = timedelta(milliseconds=1)


def parse_log_time(text):
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    try:
        return re.fullmatch(pattern, text, re.ASCII) and datetime.fromisoformat(
            text
        ).astimezone(UTC)
    except ValueError:
        return None


@functools.cache
def lines(t):
    """Parse the well-formed log lines and return them keyed by line ID."""
    parsed = {}
    for row in t.service_logs:
        record = parse_json_object(row.log_line) or {}
        if all(
            type(record.get(name)) is str for name in STANDARD_LOG_FIELDS
        ) and parse_log_time(record["timestamp"]):
            int_values = {
                k: v
                for k, v in record.items()
                if type(v) is int and -(2**63) <= v < 2**63
            }
            text_fields = (
                *STANDARD_LOG_FIELDS,
                "issue_key",
                "exception_type",
                "secure_link",
            )
            parsed[row.line_id] = SimpleNamespace(
                **vars(row),
                **{name: str_or_none(record.get(name)) for name in text_fields},
                **{
                    name: int_values.get(name)
                    for name in ("duration_ms", "status_code")
                },
                at=parse_log_time(record["timestamp"]),
                extra_keys=",".join(sorted(record.keys() - STANDARD_LOG_FIELDS)),
            )
    return parsed


def log_ingest(t):
    field_names = "at level logger message issue_key exception_type duration_ms status_code extra_keys"
    for row in t.service_logs:
        line = lines(t).get(row.line_id)
        values = [getattr(line, name, None) for name in field_names.split()]
        yield row.line_id, row.replica_name, bool(line), *values


def job_traces(t):
    sorted_lines = sorted(lines(t).values(), key=lambda line: (line.at, line.line_id))
    for replica, replica_lines in group_by(
        sorted_lines, lambda line: line.replica_name
    ).items():
        start_indices = [
            index
            for index, line in enumerate(replica_lines)
            if line.message == "job started"
        ]
        for start_index, stop_index in itertools.pairwise(
            [*start_indices, len(replica_lines)]
        ):
            start = replica_lines[start_index]
            job_lines = [
                line
                for line in replica_lines[start_index:stop_index]
                if line.issue_key == start.issue_key
            ]
            outcomes = [
                (
                    line.message[4:],
                    count,
                    (line.at - start.at) // MILLISECOND,
                    line.exception_type,
                )
                for count, line in enumerate(job_lines, 1)
                if line.message in ("job finished", "job skipped", "job failed")
            ]
            outcome = outcomes[0] if outcomes else ("lost", len(job_lines), None, None)
            yield start.line_id, replica, start.issue_key, start.at, *outcome


def log_link_redact(t):
    exposed_lines = [
        line for line in lines(t).values() if re.search("[?#]", line.secure_link or "")
    ]
    for link, group in group_by(
        exposed_lines, lambda line: re.split("[?#]", line.secure_link)[0]
    ).items():
        timestamps = [line.at for line in group]
        yield link, len(group), len({line.secure_link for line in group}), min(
            timestamps
        ), max(timestamps)


def log_errors_stream(t):
    windows = {}
    for line in lines(t).values():
        latest_start = line.at.replace(
            minute=line.at.minute // 15 * 15, second=0, microsecond=0
        )
        for step in range(4):
            key = latest_start - step * HOUR / 4, line.logger
            windows.setdefault(key, []).append(line.level in ("ERROR", "CRITICAL"))
    return [
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in windows.items()
    ]


def durations(t):
    """Return the logged durations grouped by month, logger and message."""
    timed_lines = [line for line in lines(t).values() if line.duration_ms is not None]
    groups = group_by(
        timed_lines,
        lambda line: (line.at.date().replace(day=1), line.logger, line.message),
    )
    return {key: [line.duration_ms for line in group] for key, group in groups.items()}


def latency_quantiles(t):
    return [(*key, len(values), max(values)) for key, values in durations(t).items()]


def queue_backlog(t):
    spans_by_hour = {}
    for deliveries in group_by(t.queue_deliveries, lambda d: d.message_id).values():
        start, end = min(d.enqueued_at for d in deliveries), max(
            d.delivered_at for d in deliveries
        )
        hour = start.replace(minute=0, second=0, microsecond=0)
        while start < end and hour < end:
            spans_by_hour.setdefault(hour, []).append((max(start, hour), end))
            hour += HOUR
    for hour, spans in spans_by_hour.items():
        peak = max(
            sum(start <= instant < end for start, end in spans) for instant, _ in spans
        )
        yield hour, len(spans), peak, min(peak, 3)


def log_retention(t, days=30):
    today = max(row.ingested_at for row in t.service_logs).date()
    daily_groups = group_by(
        lines(t).values(), lambda line: (line.at.date(), line.logger, line.level)
    )
    for key, group in daily_groups.items():
        max_duration = max(
            (line.duration_ms for line in group if line.duration_ms is not None),
            default=None,
        )
        yield *key, len(group), max_duration, len(group) * (
            (today - key[0]).days <= days
        )
