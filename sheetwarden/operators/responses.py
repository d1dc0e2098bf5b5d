"""Parse an external validator's JSON responses into runs.

A *run* is one validation: a row with its result, metadata and an array of findings in report
order. Reports, comments and analytics all consume runs, since the built-in validation also
produces them. A run's findings come from one document, so grouping by run is always bounded.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import let, cached_expression, struct_of
from sheetwarden.functions.detail_text import detail_json, detail_tables
from sheetwarden.functions.json_reading import DOCUMENT, with_parsed_json
from sheetwarden.functions.text import fill_null
from sheetwarden.options import DEFAULT_OPTIONS, Options

BUCKETS = ("admin_errors", "errors", "warnings", "info", "admin_info", "passed")
FAILING_BUCKETS = BUCKETS[:2]
EXPORTED_BUCKETS = BUCKETS[:4]
# Fallback keys for both finding lists and summary counters, used when the plural key is absent.
_SINGULAR_BUCKET_NAMES = {
    "admin_errors": "admin_error",
    "errors": "error",
    "warnings": "warning",
}
_EXPORTED_BUCKET_ALIASES = [
    (name, _SINGULAR_BUCKET_NAMES.get(name, name)) for name in EXPORTED_BUCKETS
]

# Maps run columns to their source fields in the response's `metadata` object.
METADATA_FIELDS = {
    "validated_type": "dataset_type",
    "validation_date": "validation_date",
    "file_name": "file_name",
    "validator_version": "validator_version",
    "spec_version": "spec_version",
}

TEXT_FIELDS = ("message", "severity", "sheet_name", "column_name")
REPORT_FIELDS = (*TEXT_FIELDS, "detail_rows", "detail_table")

# Fallback findings for a response that is not a JSON object.
_UNREADABLE_RESPONSE_JSON = (
    '[{"admin_errors": [{"rule": "SCHEMA_MISMATCH", "severity": "ADMIN",'
    ' "message": "Unreadable validator response"}]}]'
)
# Finding fields re-parsed from the raw JSON, since a variant loses key order and value formatting.
_RAW_JSON_EXTRACTORS = {
    "details": detail_json,
    "detail_table": functools.partial(detail_tables, lists=_EXPORTED_BUCKET_ALIASES),
}


def parse_runs(
    responses: DataFrame,
    members: Sequence[str] = (),
    graded: bool = False,
    max_table_rows: int | None = None,
) -> DataFrame:
    """Parse batch or streaming responses, including malformed ones, into one run per `run_id`.

    Adds `broken`, `success` as reported by the validator, the `METADATA_FIELDS` columns, `findings`
    and, if `graded`, the `parse_tier`: strict, tolerant or broken. A finding has `bucket`, `seq`,
    `rule` and only the fields requested in `members`, since each adds parsing and shuffle cost:

    * any of `TEXT_FIELDS`;
    * `details`, its details object as JSON;
    * `detail_rows`, the number of rows its details expand to, or null if they do not expand;
    * `detail_table`, those rows as an array of `(name, cells)` columns, for exported findings.
      `max_table_rows` caps the total rows across a run's tables but does not affect `detail_rows`.
    """
    response_with_details = F.when(_has_details(), F.col("response"))
    extract_tables = functools.partial(
        _RAW_JSON_EXTRACTORS["detail_table"], max_rows=max_table_rows
    )
    extractors = _RAW_JSON_EXTRACTORS | {"detail_table": extract_tables}
    raw_columns = {
        name: extract(response_with_details)
        for name, extract in extractors.items()
        if name in members
    }
    fallback = {
        "broken": F.col("document").isNull(),
        "document": F.coalesce(
            "document", F.parse_json(F.lit(_UNREADABLE_RESPONSE_JSON))
        ),
    }
    columns = {**_run_columns(), "findings": _parse_findings(tuple(members))}
    # Deduplicate before the expensive raw JSON pass, or last if there is none, when rows are narrow.
    runs = (
        with_parsed_json(
            responses.dropDuplicates(["run_id"]) if raw_columns else responses,
            "response",
        )
        .withColumns(raw_columns | fallback)
        .withColumns(columns | ({"parse_tier": _parse_tier()} if graded else {}))
        .drop("document", *raw_columns)
    )
    return runs if raw_columns else runs.dropDuplicates(["run_id"])


def parse_runs_for_reports(
    responses: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Parse runs with all fields needed for reports, capping detail tables at the row budget."""
    return parse_runs(responses, REPORT_FIELDS, max_table_rows=options.max_detail_rows)


@cached_expression
def _has_details() -> Column:
    finding_lists = DOCUMENT.cast("map<string, array<struct<details: struct<>>>>")
    return F.exists(
        F.map_values(finding_lists),
        lambda items: F.exists(items["details"], F.isnotnull),
    )


def has_passed() -> Column:
    """Return whether a run reported success, treating a null `success` as false."""
    return F.col("success").eqNullSafe(True)


@cached_expression
def _run_columns() -> dict[str, Column]:
    is_broken = F.col("broken")
    metadata = {
        name: DOCUMENT["metadata"][field].string()
        for name, field in METADATA_FIELDS.items()
    }
    requested_type = F.when(is_broken, F.col("dataset_type"))
    return {
        "success": ~is_broken & DOCUMENT["success"].boolean(),
        **metadata,
        "validated_type": F.coalesce(metadata["validated_type"], requested_type),
    }


@cached_expression
def _parse_findings(members: tuple[str, ...]) -> Column:
    text_fields = [name for name in members if name in TEXT_FIELDS]
    raw_fields = [name for name in members if name in _RAW_JSON_EXTRACTORS]
    schema_fields = [f"{name}: binary" for name in ("rule", *text_fields)]
    if "detail_rows" in members:
        schema_fields.append("details: map<string, array<struct<>>>")

    def read_entries(name: str) -> Column:
        items = (
            DOCUMENT[name]
            .cast(f"array<struct<{', '.join(schema_fields)}>>")
            .alias("item")
        )
        raw_arrays = [
            F.coalesce(F.col(field)[name], F.array()).alias(field)
            for field in raw_fields
        ]
        return F.arrays_zip(items, *raw_arrays)

    def build_finding(bucket: Column, entry: Column, seq: Column) -> Column:
        item = entry["item"]
        values = {name: item[name].cast("string") for name in text_fields}
        if "detail_rows" in members:
            values["detail_rows"] = _count_detail_rows(item["details"])
        return struct_of(
            bucket=bucket,
            seq=seq.cast("bigint"),
            rule=fill_null(item["rule"].cast("string")),
            **values,
            **{name: entry[name] for name in raw_fields},
        )

    def build_bucket_findings(bucket: Column) -> Column:
        valid_entries = F.filter(
            bucket["entries"], lambda entry: entry["item"].isNotNull()
        )
        return F.transform(
            valid_entries, lambda entry, seq: build_finding(bucket["name"], entry, seq)
        )

    buckets = [
        struct_of(name=F.lit(name), entries=_read_bucket_or_alias(name, read_entries))
        for name in BUCKETS
    ]
    return F.flatten(
        F.array_compact(F.transform(F.array(*buckets), build_bucket_findings))
    )


def _read_bucket_or_alias(bucket: str, read: Callable[[str], Column]) -> Column:
    if bucket not in _SINGULAR_BUCKET_NAMES:
        return read(bucket)
    return F.when(DOCUMENT.has(bucket), read(bucket)).otherwise(
        read(_SINGULAR_BUCKET_NAMES[bucket])
    )


def _count_detail_rows(details: Column) -> Column:
    """Count the rows that a details object expands to; null if none of its fields is a list.

    The count is the common length if all fields match (non-lists have length 1), otherwise 1.
    """

    def count_rows(lengths: Column) -> Column:
        max_length = F.array_max(lengths)
        lengths_match = F.forall(
            lengths, lambda length: F.coalesce(length, F.lit(1)) == max_length
        )
        return F.when(lengths_match, max_length).when(max_length.isNotNull(), 1)

    lengths = F.transform(F.map_values(details), lambda value: F.array_size(value))
    return let(lengths, count_rows).cast("bigint")


@cached_expression
def _parse_tier() -> Column:
    """Classify a response as strict, tolerant or broken.

    A response is strict if every required field is present and has the correct type.
    """
    summary = DOCUMENT["summary"]
    counter_types = [
        F.coalesce(
            summary[name].kind(), summary[_SINGULAR_BUCKET_NAMES.get(name, name)].kind()
        )
        for name in BUCKETS
    ]
    item_schema = """struct<rule: binary, message: binary, severity: binary,
        sheet_name: variant, column_name: variant, details: variant>"""

    def read_items(name: str) -> Column:
        items = DOCUMENT[name].cast(f"array<{item_schema}>")
        return F.when(DOCUMENT.has(name), items).otherwise(F.array())

    # A bucket that is not a list casts to null, which makes the flattened array null as well.
    all_items = F.flatten(
        F.array(*(_read_bucket_or_alias(name, read_items) for name in BUCKETS))
    )
    conditions = [
        DOCUMENT["success"].kind() == "BOOLEAN",
        *(
            (data_type == "BIGINT") | (data_type == "BOOLEAN")
            for data_type in counter_types
        ),
        *(
            DOCUMENT["metadata"][field].kind() == "STRING"
            for field in METADATA_FIELDS.values()
        ),
        F.forall(all_items, _is_strict_finding),
    ]
    is_strict = functools.reduce(operator.and_, conditions)
    return (
        F.when(F.col("broken"), "broken")
        .when(is_strict, "strict")
        .otherwise("tolerant")
    )


def _is_strict_finding(item: Column) -> Column:
    def is_null_or_castable(name: str, data_type: str) -> Column:
        value = item[name]
        return (
            value.isNull()
            | F.is_variant_null(value)
            | value.try_cast(data_type).isNotNull()
        )

    return (
        F.concat(item["rule"], item["message"], item["severity"]).isNotNull()
        & is_null_or_castable("sheet_name", "binary")
        & is_null_or_castable("column_name", "binary")
        & is_null_or_castable("details", "struct<>")
    )


@cached_expression
def response_json(details: Callable[[Column], Column]) -> Column:
    """Serialize a run to the JSON format that `parse_runs` classifies as strict.

    `details` builds the details object for each finding.
    """

    def to_response_item(finding: Column) -> Column:
        text_fields = {name: finding[name] for name in ("rule", *TEXT_FIELDS)}
        return struct_of(**text_fields, details=details(finding))

    def filter_by_bucket(name: str) -> Column:
        return F.filter("findings", lambda finding: finding["bucket"] == name)

    buckets = {name: filter_by_bucket(name) for name in BUCKETS}
    response = struct_of(
        success="success",
        summary=struct_of(
            **{name: F.size(findings) for name, findings in buckets.items()}
        ),
        **{
            name: F.transform(findings, to_response_item)
            for name, findings in buckets.items()
        },
        metadata=struct_of(**{field: name for name, field in METADATA_FIELDS.items()}),
    )
    return F.to_json(response)
