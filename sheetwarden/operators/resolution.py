"""Resolve each submission's source file and the dataset type to validate it as."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions import links
from sheetwarden.functions.columns import first_match
from sheetwarden.functions.text import strip_to_null
from sheetwarden.operators.skew import lookup_join_nullable_key
from sheetwarden.options import DEFAULT_OPTIONS, Options

_SECURE_FILE_NAME = "secure_dataset.xlsx"


def check_links(df: DataFrame, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Check each `link` against the host allowlist and add a redacted copy that is safe to log."""
    return df.withColumns(
        {
            "scheme": links.scheme("link"),
            "authority": links.authority("link"),
            "allowed": links.is_allowed_url("link", options.allowed_hosts),
            "safe_link": links.strip_query_and_fragment("link"),
        }
    )


def extract_workbook_links(
    pages: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Extract each repository page's first workbook `link` and file name; null for error pages."""
    link = links.first_workbook_link("html", options.repository_host)
    page_links = pages.select(
        "page_url", F.when(F.col("http_status") < 400, link).alias("link")
    )
    return page_links.withColumn("file_name", F.substring_index("link", "/", -1))


def size_status(options: Options = DEFAULT_OPTIONS) -> Column:
    """Classify a manifest's file as `accepted`, `oversized` or `missing` (the fetch failed)."""
    size = F.col("size_bytes")
    return (
        F.when(size.isNull(), "missing")
        .when(size > options.max_file_bytes, "oversized")
        .otherwise("accepted")
    )


def with_ticket_sources(
    tickets: DataFrame,
    pages: DataFrame,
    files: DataFrame,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Add the usable file IDs for each ticket's latest attachment and repository page.

    Both are the same for every delivery, so they are looked up once per ticket.
    """
    page_links = extract_workbook_links(pages, options).select(
        "page_url",
        F.col("link").alias("page_link"),
        F.col("file_name").alias("page_file_name"),
    )
    lookups = [
        (page_links, "page_url", F.col("page_url")),
        (
            _get_usable_files(files, "attachment_file", options),
            "url",
            F.col("latest_dataset.url"),
        ),
        (
            _get_usable_files(files, "page_file", options),
            "url",
            _link_if_allowed("page_link", options),
        ),
    ]
    for lookup_df, join_key, key_expr in lookups:
        tickets = lookup_join_nullable_key(
            tickets, lookup_df, join_key, key_expr, salt_by="issue_key"
        )
    return tickets


def resolve_source(
    submissions: DataFrame, files: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Add the `source_kind`, `file_id` and `file_name` of the first usable source.

    `source_kind` is `none` if no source is usable. `submissions` must include the ticket columns
    from `with_ticket_sources`. Only file metadata is joined; file contents are not read.
    """
    usable_files = _get_usable_files(files, "secure_file", options)
    link = _link_if_allowed("secure_link", options)
    sources = [
        ("attachment", F.col("attachment_file"), F.col("latest_dataset.filename")),
        ("page", F.col("page_file"), F.col("page_file_name")),
        ("secure_link", F.col("secure_file"), _SECURE_FILE_NAME),
    ]
    return lookup_join_nullable_key(
        submissions, usable_files, "url", link, salt_by="delivery_id"
    ).withColumns(
        {
            "source_kind": first_match(
                ((file_id.isNotNull(), kind) for kind, file_id, _ in sources), "none"
            ),
            "file_id": F.coalesce(*(file_id for _, file_id, _ in sources)),
            "file_name": first_match(
                (file_id.isNotNull(), name) for _, file_id, name in sources
            ),
        }
    )


def _link_if_allowed(link_col: str, options: Options) -> Column:
    return F.when(
        links.is_allowed_url(link_col, options.allowed_hosts), F.col(link_col)
    )


def _get_usable_files(files: DataFrame, output_col: str, options: Options) -> DataFrame:
    """Return the lowest `file_id` within the size limit for each `url`, aliased as `output_col`."""
    within_limit = files.where(F.col("size_bytes") <= options.max_file_bytes)
    return within_limit.groupBy("url").agg(F.min("file_id").alias(output_col))


def with_dataset_type(submissions: DataFrame) -> DataFrame:
    """Resolve `dataset_type` and record its `type_source`: form, payload or programme.

    `submissions` must include the ticket's `form_type`.
    """
    is_dataset = F.lower("type_of_output").contains("dataset")
    type_suffix = F.when(is_dataset, "_dataset").otherwise("_analysis")
    candidates = [
        ("form", F.col("form_type").isNotNull(), F.col("form_type")),
        ("payload", strip_to_null("dataset_type").isNotNull(), F.col("dataset_type")),
        ("programme", F.lit(True), F.concat(F.lower("type_of_programme"), type_suffix)),
    ]
    return submissions.withColumns(
        {
            "dataset_type": first_match(
                (condition, value) for _, condition, value in candidates
            ),
            "type_source": first_match(
                (condition, source) for source, condition, _ in candidates
            ),
        }
    )
