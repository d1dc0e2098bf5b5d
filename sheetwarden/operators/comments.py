"""Build the summary comment that a validation run posts on its ticket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import cached_expression, struct_of
from sheetwarden.functions.rich_text import (
    DIVIDER,
    EMPHASIS,
    STRONG,
    Node,
    bullet,
    bullet_list,
    document,
    link_to,
    panel,
    paragraph,
    render,
    splice,
    table,
    table_row,
    text,
)
from sheetwarden.functions.text import fill_null
from sheetwarden.operators.findings import aggregate_rule_results
from sheetwarden.operators.publishing import is_oversize, size_in_mib
from sheetwarden.operators.reports import report_name
from sheetwarden.operators.responses import METADATA_FIELDS, has_passed
from sheetwarden.operators.skew import lookup_join
from sheetwarden.options import DEFAULT_OPTIONS, MIB, Options

FORM_CONTEXT_COLUMNS = ("requested_action", "resource_url")
_RUN_COLUMNS = (
    "run_id",
    "issue_key",
    "dataset_type",
    "success",
    "report_bytes",
    *METADATA_FIELDS,
)

# Fallback text for values missing from the form or the request.
_ACTION_PLACEHOLDER = "Archive/Publish (Standard)"
_RESOURCE_PLACEHOLDER = "Not Provided (No link specified)"
_TYPE_PLACEHOLDER = "Unknown"


def help_links(options: Options = DEFAULT_OPTIONS) -> Column:
    """Return `(link_no, title, url)` for each configured link matching a run's validated type."""

    def matches_type(dataset_type: str | None) -> Column:
        return (
            F.col("validated_type").contains(dataset_type)
            if dataset_type
            else F.lit(True)
        )

    links = [
        F.when(
            matches_type(link.dataset_type),
            struct_of(
                link_no=F.lit(link_no), title=F.lit(link.title), url=F.lit(link.url)
            ),
        )
        for link_no, link in enumerate(options.help_links, 1)
    ]
    link_array = F.array(*links).cast(
        "array<struct<link_no int, title string, url string>>"
    )
    return F.array_compact(link_array)


def get_failure_help_links(
    runs: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per help link for each run that did not pass."""
    return runs.where(~has_passed()).select("run_id", F.inline(help_links(options)))


def build_run_comments(
    runs: DataFrame, tickets: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build each run's comment, using the form context from the matching row in `tickets`."""
    rule_results = aggregate_rule_results(runs.select(*_RUN_COLUMNS, "findings"))
    with_context = lookup_join(
        rule_results, tickets.select("issue_key", *FORM_CONTEXT_COLUMNS), ["issue_key"]
    )
    return with_comment(with_context, options)


def with_comment(runs: DataFrame, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Add `comment_json`, its section names as `blocks`, and the summary values it displays.

    `runs` must include the arrays from `aggregate_rule_results`, the `FORM_CONTEXT_COLUMNS` and
    `report_bytes`.
    """
    summary_columns = {
        "verdict": F.when(has_passed(), "PASSED").otherwise("FAILED"),
        "action_text": fill_null("requested_action", _ACTION_PLACEHOLDER),
        "resource_text": fill_null("resource_url", _RESOURCE_PLACEHOLDER),
        "type_text": _text_or_placeholder(F.upper("dataset_type"), _TYPE_PLACEHOLDER),
    }
    return runs.withColumns(summary_columns).withColumns(_comment_columns(options))


@cached_expression
def _comment_columns(options: Options) -> dict[str, Column]:
    passed, always = has_passed(), F.lit(True)
    sections = [
        ("status", always, _status_panel()),
        ("context", always, _context_panel()),
        ("rules", F.size("rule_counts") > 0, _rule_table()),
        ("passed", always, _passed_checks()),
        ("fix", ~passed, _how_to_fix(options)),
        ("links", ~passed, _links(options)),
        ("next", passed, _next_steps()),
        ("divider", always, render(DIVIDER)),
        ("footer", always, _footer(options)),
        ("oversize", is_oversize(options), _oversize_warning(options)),
    ]
    names = [F.when(condition, name) for name, condition, _ in sections]
    blocks = [F.when(condition, rendered) for _, condition, rendered in sections]
    return {
        "blocks": F.concat_ws(",", *names),
        "comment_json": render(document(splice(*blocks))),
    }


def _text_or_placeholder(value: Column, placeholder: str) -> Column:
    """Replace null or empty text with `placeholder`; the comment format forbids empty text nodes."""
    return F.when(value != "", value).otherwise(placeholder)


def _heading(title: str) -> Node:
    return paragraph(text(title, STRONG))


def _status_panel() -> Column:
    panel_type = F.when(has_passed(), "success").otherwise("error")
    headline = F.concat(F.lit("VALIDATION "), "verdict")
    return render(panel(panel_type, paragraph(text(headline, STRONG))))


def _context_panel() -> Column:
    resource = F.col("resource_text")
    url = F.col("resource_url")
    resource_node = F.when(url.isNull(), render(text(resource))).otherwise(
        render(text(resource, link_to(url)))
    )
    checked_as = F.concat(
        F.lit(" (checked as "), fill_null("validated_type", "unknown"), F.lit(")")
    )
    request_details = bullet_list(
        bullet(text("Requested action: ", STRONG), text(F.col("action_text"))),
        bullet(text("Resource: ", STRONG), splice(resource_node)),
        bullet(
            text("Dataset type: ", STRONG),
            text(F.col("type_text")),
            text(checked_as, EMPHASIS),
        ),
    )
    return render(panel("note", _heading("Your request"), request_details))


def _rule_table() -> Column:
    def render_row(rule_count: Column) -> Column:
        rule = _text_or_placeholder(rule_count["rule"], "(unnamed)")
        return render(
            table_row(rule, rule_count["severity_label"], rule_count["findings"])
        )

    header = table_row("Check", "Severity", "Findings", header=True)
    rows = splice(F.transform("rule_counts", render_row))
    return render(_heading("Checks that need attention"), table(header, rows))


def _passed_checks() -> Column:
    count = F.size("passed_rules")
    names = F.array_join("passed_rules", ", ")
    summary = F.concat(count.cast("string"), F.lit(" check(s) passed cleanly: "), names)
    message = F.when(count > 0, summary).otherwise("0 checks passed cleanly.")
    return render(paragraph(text(message, EMPHASIS)))


def _how_to_fix(options: Options) -> Column:
    steps = bullet_list(
        bullet(
            text("Open "), text(report_name(options), STRONG), text(" on this ticket.")
        ),
        bullet(
            text(
                "Use its detail sheets to find the rows concerned, and correct your dataset."
            )
        ),
        bullet(
            text("Attach the corrected workbook. It is validated again automatically.")
        ),
    )
    return render(_heading("What to do"), steps)


def _links(options: Options) -> Column:
    links = help_links(options)
    bullets = F.transform(
        links, lambda x: render(bullet(text(x["title"], link_to(x["url"]))))
    )
    return F.when(
        F.size(links) > 0, render(_heading("Help"), bullet_list(splice(bullets)))
    )


def _next_steps() -> Column:
    message = paragraph(
        text("Nothing more is needed from you. Your request moves on from here.")
    )
    return render(_heading("What happens next"), message)


def _footer(options: Options) -> Column:
    metadata = {
        "Service": F.lit(options.service_version),
        "Validator": F.col("validator_version"),
        "Spec": F.col("spec_version"),
        "Validated at": F.col("validation_date"),
    }
    parts = [
        F.concat(F.lit(f"{label} "), fill_null(v, "unknown"))
        for label, v in metadata.items()
    ]
    return render(paragraph(text(F.concat_ws(" | ", *parts), EMPHASIS)))


def _oversize_warning(options: Options) -> Column:
    limit_mib = f"{options.max_file_bytes / MIB:g}"
    warning = F.concat(
        F.lit("At "),
        size_in_mib(),
        F.lit(
            f" MiB, the report is over the upload limit of {limit_mib} MiB. Ask support for it."
        ),
    )
    return render(paragraph(text(warning, STRONG)))
