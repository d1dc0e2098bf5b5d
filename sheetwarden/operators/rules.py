"""Validation rules. Add your own by passing more `Rule`s to the validation jobs."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.functions.text import fill_null
from sheetwarden.operators import checks, cleaning
from sheetwarden.operators.datasets import DATASET_KEY, Datasets

# Names and types of the fields that describe a violation's location and cause.
VIOLATION_FIELDS = {
    "sheet_name": "string",
    "row_no": "bigint",
    "record_id": "string",
    "column_name": "string",
    "problem": "string",
    "value": "string",
    "expected": "string",
    "raw_value": "string",
    "occurrences": "bigint",
    "first_row_no": "bigint",
}


@dataclass(frozen=True)
class Rule:
    """A named check and how its violations are reported.

    Attributes:
        name: Shown in findings, reports and comments.
        check: Returns one row per violation with `file_id`, `dataset_type` and any of
            `VIOLATION_FIELDS`.
        message: The message reported if there are violations.
        bucket: The severity: `admin_errors` if the dataset cannot be validated at all, `errors`
            if it fails validation, otherwise `warnings` or `info`.
        dataset_types: The types to which the rule applies; all if empty.
        fields: SQL expressions for violation fields that the check does not return by name.
        by_column: Whether findings are grouped per column rather than per sheet.
        details: The check's output columns used to display and sort the rule's detail sheet. Each
            is a violation field, a source column in `fields`, or `dataset_type`. Defaults to the
            fields that the violations populate.
        by_content: Whether the check depends only on a dataset's own type, specs, rows and active
            changes. Only then may its findings be reused for a copy of the dataset.
    """

    name: str
    check: Callable[[Datasets], DataFrame]
    message: str
    bucket: str = "errors"
    dataset_types: tuple[str, ...] = ()
    fields: Mapping[str, str] = field(default_factory=dict)
    by_column: bool = False
    details: tuple[str, ...] = ()
    by_content: bool = False

    def __post_init__(self) -> None:
        if unmapped := set(self.details) - {
            "dataset_type",
            *VIOLATION_FIELDS,
            *self.fields.values(),
        }:
            raise ValueError(
                f"no violation field of {self.name} holds {sorted(unmapped)}"
            )

    @property
    def headers(self) -> list[str]:
        """The columns that the rule's detail sheet can have."""
        return list(self.details or VIOLATION_FIELDS)

    def applies(self) -> Column:
        """Return whether the rule applies to a row's `dataset_type`."""
        if not self.dataset_types:
            return F.lit(True)
        return F.col("dataset_type").isin(*self.dataset_types)

    def violations(self, datasets: Datasets) -> DataFrame:
        """Return the check's rows with `rule` and all `VIOLATION_FIELDS`; `problem` is never null."""
        violations_df = self.check(
            datasets.where(self.applies()) if self.dataset_types else datasets
        )
        source_exprs = {name: name for name in violations_df.columns} | dict(
            self.fields
        )
        cast_exprs = [
            f"cast({source_exprs.get(name, 'null')} as {data_type}) as {name}"
            for name, data_type in VIOLATION_FIELDS.items()
        ]
        rule_columns = {
            "rule": F.lit(self.name),
            "problem": fill_null("problem", self.message),
        }
        return violations_df.selectExpr(*DATASET_KEY, *cast_exprs).withColumns(
            rule_columns
        )

    def detail_row(self) -> Column:
        """Return a violation's cells for `headers`, as `(number, text)` so numbers sort numerically."""
        field_by_source = {
            source: name for name, source in self.fields.items() if self.details
        }

        def build_cell(name: str) -> Column:
            number = (
                F.col(name) if VIOLATION_FIELDS.get(name) == "bigint" else F.lit(None)
            )
            return struct_of(
                number=number.cast("bigint"), text=fill_null(F.col(name).cast("string"))
            )

        return F.array(
            *(
                build_cell(field_by_source.get(header, header))
                for header in self.headers
            )
        )


_content_rule = functools.partial(Rule, by_content=True)

STANDARD_RULES = (
    _content_rule(
        "Unreadable",
        checks.unreadable_datasets,
        "The file could not be read",
        "admin_errors",
    ),
    _content_rule(
        "UnknownType",
        checks.untyped_datasets,
        "The dataset type has no spec",
        "admin_errors",
    ),
    _content_rule(
        "MissingSheet",
        checks.missing_sheets,
        "A required sheet is missing",
        fields={"sheet_name": "sheet"},
        details=("sheet", "dataset_type"),
    ),
    _content_rule(
        "DuplicateSheetMatches",
        checks.duplicate_sheets,
        "Several sheets match one expected sheet",
        fields={
            "sheet_name": "sheet",
            "value": "sheet_list",
            "occurrences": "match_count",
        },
        details=("sheet", "match_count", "sheet_list"),
    ),
    _content_rule(
        "Mandatory",
        checks.mandatory_gaps,
        "Mandatory data is missing",
        by_column=True,
        details=("sheet_name", "column_name", "row_no", "problem"),
    ),
    _content_rule(
        "UniqueColumn",
        checks.repeated_keys,
        "Rows share a key",
        fields={"record_id": "key_value"},
        details=("sheet_name", "row_no", "key_value", "occurrences", "first_row_no"),
    ),
    _content_rule(
        "Schema",
        checks.schema_violations,
        "Values do not fit the column's type or allowed values",
        fields={"value": "cell_text"},
        by_column=True,
        details=("sheet_name", "row_no", "column_name", "problem", "cell_text"),
    ),
    _content_rule(
        "CleaningLog",
        cleaning.log_discrepancies,
        "The cleaning log and the changes made disagree",
        fields={"value": "clean_value", "expected": "logged_value"},
        details=(
            "record_id",
            "column_name",
            "problem",
            "raw_value",
            "clean_value",
            "logged_value",
        ),
    ),
)

ROSTER_SIZE_RULE = _content_rule(
    "RosterSize",
    checks.roster_mismatches,
    "A household's stated size differs from its roster",
    dataset_types=("msna",),
    fields={"value": "stated_size", "expected": "roster_rows"},
)
