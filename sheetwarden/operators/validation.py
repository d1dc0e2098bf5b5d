"""Run validation rules over datasets and aggregate violations into verdicts and findings."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.cells import index_of
from sheetwarden.functions.columns import let, map_values, cached_expression, struct_of
from sheetwarden.functions.text import fill_null
from sheetwarden.functions.times import utc_date
from sheetwarden.operators.datasets import DATASET_KEY, Datasets
from sheetwarden.operators.responses import BUCKETS, EXPORTED_BUCKETS, FAILING_BUCKETS
from sheetwarden.operators.rules import STANDARD_RULES, Rule
from sheetwarden.operators.skew import flag_first_rows, lookup_join
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.sources.workspace import materialize

_SEVERITIES = {
    "admin_errors": "ADMIN",
    "errors": "ERROR",
    "warnings": "WARNING",
    "info": "INFO",
    "passed": "PASSED",
}
# A finding aggregates a rule's violations per sheet, or per column within a sheet.
_FINDING_KEY = ("rule_no", "sheet_name", "finding_column")
_FINDING_DETAIL_FIELDS = {
    "sheet_name": "string",
    "column_name": "string",
    "detail_rows": "bigint",
}
# Shuffling the rows costs as much as several scans, so it is only worthwhile with many rules.
_MANY_RULES_THRESHOLD = 10


def validate(datasets: Datasets, rules: Sequence[Rule] = STANDARD_RULES) -> Validation:
    """Eagerly find all violations in a single Spark query, sharing the row shuffle across rules."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError(
            "there must be at least one rule, and each must have its own name"
        )
    if unknown := {rule.bucket for rule in rules} - set(EXPORTED_BUCKETS):
        raise ValueError(
            f"a rule's bucket must be one of {EXPORTED_BUCKETS}, not {sorted(unknown)}"
        )
    violations = materialize(find_violations(datasets.materialized(), rules))
    sorted_rules = sorted(rules, key=lambda rule: BUCKETS.index(rule.bucket))
    return Validation(datasets.files, violations, tuple(sorted_rules))


def find_violations(datasets: Datasets, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule violation, with the `rule` name and `VIOLATION_FIELDS`."""
    datasets = replace(
        datasets,
        shares_scan=len(rules) >= _MANY_RULES_THRESHOLD,
        together=len(rules) > 1,
    )
    violation_dfs = [rule.violations(datasets) for rule in rules]
    return functools.reduce(lambda acc, df: acc.unionByName(df), violation_dfs)


@dataclass(frozen=True)
class Validation:
    """The result of `validate`: all violations of `rules` in the datasets listed in `files`."""

    files: DataFrame
    violations: DataFrame
    rules: tuple[Rule, ...]

    def runs(self, options: Options = DEFAULT_OPTIONS) -> DataFrame:
        """Return one run per dataset, with the verdict, findings and metadata used by reports.

        Each run also has a total `violations` count and `results` of `(rule, bucket, violations)`.
        A dataset with an admin error could not be validated, so it has no other results.

        A finding's `detail_rows` is its full violation count, without truncation.
        """
        # Union with the files before grouping so that datasets without violations are retained.
        files = self.files.select(
            *DATASET_KEY, F.struct(*self.files.columns).alias("file")
        )
        return (
            files.unionByName(self._breaches(), allowMissingColumns=True)
            .groupBy(*DATASET_KEY)
            .agg(
                F.first("file", ignorenulls=True).alias("file"),
                F.sort_array(F.collect_list("breach"))["finding"].alias("breaches"),
            )
            .select("file.*", "breaches", self._results().alias("results"))
            .withColumns(_run_columns(options))
            .drop("breaches")
        )

    def ids(self) -> DataFrame:
        """Hash the key and violations of each dataset with violations into a `validation_id`."""
        row_hash = F.xxhash64(F.to_json(F.struct(*self.violations.columns))).cast(
            "decimal(38,0)"
        )
        hash_sums = self.violations.groupBy(*DATASET_KEY).agg(
            F.sum(row_hash).alias("total")
        )
        return hash_sums.select(
            *DATASET_KEY, F.md5(F.to_json(F.struct("*"))).alias("validation_id")
        )

    def for_reports(
        self, runs: DataFrame, options: Options = DEFAULT_OPTIONS
    ) -> DataFrame:
        """Replace the findings in `runs` with one per violated rule, including its detail table.

        Messages state the full count, while a dataset's tables share the `max_detail_rows` limit.
        Admin errors have no details.
        """
        sorted_findings = F.sort_array(F.collect_list(F.struct("rule_no", "finding")))[
            "finding"
        ]
        rule_findings = self._rule_findings(options.max_detail_rows)
        by_dataset = rule_findings.groupBy(*DATASET_KEY).agg(
            sorted_findings.alias("by_rule")
        )
        report_findings = F.filter(
            "by_rule", lambda x: F.array_contains("findings.rule", x["rule"])
        )
        return (
            lookup_join(runs, by_dataset, DATASET_KEY)
            .withColumn("findings", report_findings)
            .drop("by_rule")
        )

    def _numbered(self) -> DataFrame:
        rule_names = F.lit([rule.name for rule in self.rules])
        return self.violations.withColumn(
            "rule_no", index_of(rule_names, F.col("rule"))
        )

    def _of_rule(self, attribute: str) -> Column:
        return F.get(
            F.lit([getattr(rule, attribute) for rule in self.rules]), F.col("rule_no")
        )

    def _breaches(self) -> DataFrame:
        """Aggregate violations into one row per finding."""
        finding = _build_finding(
            self._of_rule("bucket"),
            self._of_rule("name"),
            F.format_string("%s (%d found)", self._of_rule("message"), "count"),
            sheet_name=F.col("sheet_name"),
            column_name=F.col("finding_column"),
            detail_rows=F.col("count"),
        )
        return (
            self._numbered()
            .withColumn(
                "finding_column",
                F.when(self._of_rule("by_column"), F.col("column_name")),
            )
            .groupBy(*DATASET_KEY, *_FINDING_KEY)
            .count()
            .select(
                *DATASET_KEY,
                F.struct(*_FINDING_KEY, finding.alias("finding")).alias("breach"),
            )
        )

    def _rule_findings(self, max_detail_rows: int) -> DataFrame:
        """Return one row per violated rule, collecting up to `max_detail_rows` rows per dataset."""
        detail_rows = {rule.name: rule.detail_row() for rule in self.rules}
        details = self._numbered().select(
            *DATASET_KEY, "rule_no", map_values("rule", detail_rows).alias("cells")
        )
        shown_rows = F.sort_array(
            F.collect_list(F.when(F.col("shown"), F.col("cells")))
        )
        bucket = self._of_rule("bucket")
        name = self._of_rule("name")
        keep_empty_columns = name.isin(
            [rule.name for rule in self.rules if rule.details]
        )
        finding = _build_finding(
            bucket,
            name,
            F.format_string("Violations: %d", "count"),
            detail_rows=F.when(bucket != "admin_errors", F.col("count")),
            detail_table=_to_detail_table(
                "shown", self._of_rule("headers"), keep_empty_columns
            ),
        ).withField("severity", F.lower(map_values(bucket, _SEVERITIES)))
        return (
            flag_first_rows(
                details, DATASET_KEY, ["rule_no", "cells"], max_detail_rows, "shown"
            )
            .groupBy(*DATASET_KEY, "rule_no")
            .agg(F.count("*").alias("count"), shown_rows.alias("shown"))
            .select(*DATASET_KEY, "rule_no", finding.alias("finding"))
        )

    def _results(self) -> Column:
        """Derive the result of each rule that applies to a dataset from its `breaches` column."""

        def build_result(rule: Column) -> Column:
            rule_findings = F.filter(
                "breaches", lambda finding: finding["rule"] == rule
            )
            bucket = fill_null(F.get(rule_findings, 0)["bucket"], "passed")
            return struct_of(
                rule=rule,
                bucket=bucket,
                violations=_array_sum(rule_findings["detail_rows"]),
            )

        non_admin_rules = [rule for rule in self.rules if rule.bucket != "admin_errors"]
        applicable = F.array_compact(
            F.array(*(F.when(rule.applies(), rule.name) for rule in non_admin_rules))
        )
        blocking = F.filter(
            "breaches", lambda finding: finding["bucket"] == "admin_errors"
        )["rule"]
        rule_names = F.when(F.size(blocking) > 0, F.array_distinct(blocking)).otherwise(
            applicable
        )
        return F.transform(rule_names, build_result)


@cached_expression
def _run_columns(options: Options) -> dict[str, Column]:
    violation_findings = F.filter(
        "breaches", lambda finding: F.array_contains("results.rule", finding["rule"])
    )
    passed_findings = F.transform(
        F.filter("results", lambda result: result["bucket"] == "passed"),
        lambda result: _build_finding(
            result["bucket"], result["rule"], F.lit("No problem found")
        ),
    )
    today = utc_date(F.current_timestamp()).cast("string")
    return {
        "success": ~F.arrays_overlap("results.bucket", F.lit(list(FAILING_BUCKETS))),
        "violations": _array_sum(F.col("results.violations")),
        "findings": let(
            F.concat(violation_findings, passed_findings), _number_findings_by_bucket
        ),
        "validated_type": fill_null("dataset_type"),
        "validation_date": F.lit(options.clock or today),
        "validator_version": F.lit(options.validator_version),
        "spec_version": F.lit(options.spec_version),
    }


def _build_finding(
    bucket: Column, rule: Column, message: Column, **details: Column
) -> Column:
    null_defaults = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _FINDING_DETAIL_FIELDS.items()
    }
    text_fields = {
        "rule": rule,
        "message": message,
        "severity": map_values(bucket, _SEVERITIES),
    }
    return struct_of(bucket=bucket, **text_fields, **(null_defaults | details))


def _number_findings_by_bucket(findings: Column) -> Column:
    def add_seq(finding: Column, index: Column) -> Column:
        seq = index - index_of(findings["bucket"], finding["bucket"])
        return finding.withField("seq", seq.cast("bigint"))

    return F.transform(findings, add_seq)


def _to_detail_table(
    rows_col: str, headers: Column, keep_empty_columns: Column
) -> Column:
    """Transpose an array of detail rows into a detail table, optionally keeping empty columns."""

    def build_column(name: Column, index: Column) -> Column:
        return struct_of(
            name=name, cells=F.transform(rows_col, lambda row: row[index]["text"])
        )

    columns = F.transform(headers, build_column)
    return F.filter(
        columns,
        lambda column: keep_empty_columns | (F.array_max(column["cells"]) != ""),
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), operator.add)


def explode_rule_results(verdicts: DataFrame) -> DataFrame:
    """Explode `results` into one row per dataset and evaluated rule."""
    return verdicts.select(*DATASET_KEY, F.inline("results"), "success")


def failed_rule_names() -> Column:
    """Return the names of a run's violated rules as a sorted, comma-separated string."""
    failed = F.filter("results", lambda result: result["violations"] > 0)
    return F.array_join(F.sort_array(failed["rule"]), ", ")
