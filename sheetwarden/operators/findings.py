"""Flatten findings into rows and aggregate them per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import map_values, cached_expression, struct_of
from sheetwarden.operators.responses import BUCKETS, EXPORTED_BUCKETS, FAILING_BUCKETS

# Severity labels for the buckets that require action, in summary comment order.
_ACTIONABLE_SEVERITIES = {
    "errors": "Error",
    "admin_errors": "Error",
    "warnings": "Warning",
}


def explode_findings(runs: DataFrame, key_column: str = "run_id") -> DataFrame:
    """Return one row per finding."""
    return runs.select(key_column, F.inline_outer("findings")).dropna(subset="bucket")


@cached_expression
def findings_in(*buckets: str) -> Column:
    """Filter a run's findings to the given buckets."""
    return F.filter("findings", lambda finding: finding["bucket"].isin(*buckets))


def failing_rules() -> Column:
    """Return the distinct rules that have an error or admin error in a run."""
    return F.array_distinct(findings_in(*FAILING_BUCKETS)["rule"])


def get_exported_findings(runs: DataFrame) -> DataFrame:
    """Return the findings included in a report, with their zero-based `position` in it."""
    exploded = runs.select(
        "run_id",
        F.posexplode(findings_in(*EXPORTED_BUCKETS)).alias("position", "finding"),
    )
    return exploded.select("run_id", "position", "finding.*")


@cached_expression
def bucket_counts() -> dict[str, Column]:
    """Return an expression for each bucket that counts a run's findings in it."""
    buckets = F.col("findings.bucket")
    return {
        name: (F.size(buckets) - F.size(F.array_remove(buckets, name))).cast("bigint")
        for name in BUCKETS
    }


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Count each run's findings by bucket and check them against its reported `success` flag."""
    computed_success = F.col("errors") + F.col("admin_errors") == 0
    return runs.withColumns(bucket_counts()).select(
        "run_id",
        *BUCKETS,
        computed_success.alias("computed_success"),
        F.col("success").alias("stated_success"),
        computed_success.eqNullSafe(F.col("success")).alias("verdict_agrees"),
    )


def aggregate_rule_results(runs: DataFrame) -> DataFrame:
    """Aggregate each run's findings into two arrays, preserving its other columns.

    `rule_counts` holds the number of findings per actionable bucket and rule, in comment order.
    `passed_rules` holds the sorted names of rules that passed and have no actionable findings.
    """
    run_columns = [name for name in runs.columns if name != "findings"]
    rank = map_values(
        "bucket", {name: rank for rank, name in enumerate(_ACTIONABLE_SEVERITIES)}
    )
    rule_count = struct_of(
        rank=rank,
        first_seq="first_seq",
        bucket="bucket",
        rule="rule",
        severity_label=map_values("bucket", _ACTIONABLE_SEVERITIES),
        findings="findings",
    )
    rule_counts = F.sort_array(F.collect_list(F.when(rank.isNotNull(), rule_count)))
    passed = F.collect_list(F.when(F.col("bucket") == "passed", F.col("rule")))
    return (
        runs.select(*run_columns, F.explode_outer("findings").alias("finding"))
        .groupBy(*run_columns, "finding.bucket", "finding.rule")
        .agg(F.count("*").alias("findings"), F.min("finding.seq").alias("first_seq"))
        .groupBy(*run_columns)
        .agg(rule_counts.alias("rule_counts"), passed.alias("passed"))
        .withColumn(
            "passed_rules", F.sort_array(F.array_except("passed", "rule_counts.rule"))
        )
        .drop("passed")
    )


def count_findings_by_rule(runs: DataFrame) -> DataFrame:
    """Return the rows of each run's rule table: failed check, severity and finding count."""
    rule_results = aggregate_rule_results(runs.select("run_id", "findings"))
    counts = rule_results.select(
        "run_id", F.posexplode_outer("rule_counts").alias("pos", "count")
    )
    return counts.dropna(subset="pos").select(
        "run_id",
        *(f"count.{name}" for name in ("bucket", "rule", "severity_label", "findings")),
        (F.col("pos") + 1).alias("row_no"),
    )


def summarize_passed_rules(runs: DataFrame) -> DataFrame:
    """Return the count and names of the rules that each run passed without errors or warnings."""
    return aggregate_rule_results(runs.select("run_id", "findings")).select(
        "run_id",
        F.size("passed_rules").cast("bigint").alias("passed_count"),
        F.array_join("passed_rules", ", ").alias("passed_rules"),
    )
