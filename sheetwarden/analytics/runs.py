"""Validation metrics over time by rule, ticket and project."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwarden.functions.columns import map_values, struct_of
from sheetwarden.functions.text import fill_null
from sheetwarden.functions.times import micros_between, utc_date
from sheetwarden.operators.findings import failing_rules, findings_in
from sheetwarden.operators.responses import FAILING_BUCKETS, has_passed
from sheetwarden.operators.skew import lookup_join, with_running_aggregates
from sheetwarden.operators.status import RUN_ORDER
from sheetwarden.sources.workspace import materialize

_MICROS_PER_HOUR = 3_600_000_000


def daily_rule_totals(runs: DataFrame) -> DataFrame:
    """Count findings (errors or warnings) and affected runs per UTC day, bucket and rule."""
    rules_by_bucket = [
        struct_of(bucket=F.lit(bucket), rules=findings_in(bucket)["rule"])
        for bucket in (*FAILING_BUCKETS, "warnings")
    ]
    # Streaming does not support distinct counts, so append each run's distinct rules and count those.
    exploded_rules = F.posexplode(F.concat("rules", F.array_distinct("rules"))).alias(
        "pos", "rule"
    )
    is_finding = F.col("pos") < F.col("found")
    return (
        runs.select(
            utc_date("finished_at").alias("run_day"),
            F.inline(F.array(*rules_by_bucket)),
        )
        .withColumn("found", F.size("rules"))
        .select("run_day", "bucket", "found", exploded_rules)
        .groupBy("run_day", "bucket", "rule")
        .agg(
            F.count_if(is_finding).alias("findings"),
            F.count_if(~is_finding).alias("runs"),
        )
    )


def weekly_rule_failures(runs: DataFrame) -> DataFrame:
    """Compute each rule's failure rate by week and requested dataset type, with the prior week's rate.

    Windows are applied after aggregation, so partitions hold one row per week or rule, not per run.
    """
    group_keys = ["week_start", "dataset_type"]
    # Also count every run under a null rule to get the group total in the same pass.
    rules_with_total = F.array_append(failing_rules(), F.lit(None).cast("string"))
    counts = (
        runs.select(
            F.trunc(utc_date("finished_at"), "week").alias("week_start"),
            fill_null("dataset_type").alias("dataset_type"),
            F.explode(rules_with_total).alias("rule"),
        )
        .groupBy(*group_keys, "rule")
        .count()
    )
    previous_week_window = (
        Window.partitionBy("dataset_type", "rule")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    group_window = Window.partitionBy(*group_keys)
    is_total = F.col("rule").isNull()
    totals = {
        "runs": F.max(F.when(is_total, F.col("count"))).over(group_window),
        "runs_before": F.max(F.when(is_total, F.col("count_before"))).over(
            group_window
        ),
    }
    return (
        counts.withColumn("count_before", F.max("count").over(previous_week_window))
        .withColumns(totals)
        .where(~is_total)
        .select(
            *group_keys,
            "rule",
            F.col("count").alias("failed_runs"),
            "runs",
            (F.col("count") / F.col("runs")).alias("failure_rate"),
            F.rank().over(group_window.orderBy(F.desc("count"))).alias("rank_no"),
            (F.coalesce("count_before", F.lit(0)) / F.col("runs_before")).alias(
                "previous_rate"
            ),
        )
    )


def compare_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Classify rule failures as `fixed`, `persisting` or `new` between consecutive runs.

    Each run is compared with the previous run on the same ticket. Unreadable runs are skipped.
    """
    failures = runs.where(~F.col("broken")).select(
        "issue_key", *RUN_ORDER, findings_in(*FAILING_BUCKETS)["rule"].alias("rules")
    )
    run_pairs = with_running_aggregates(
        failures,
        ["issue_key"],
        RUN_ORDER,
        latest={"previous": F.struct("run_id", "rules")},
    ).dropna(subset="previous")
    exploded_rules = run_pairs.select(
        "run_id",
        "issue_key",
        F.col("previous.run_id").alias("previous_run_id"),
        F.size("previous.rules").alias("earlier"),
        F.posexplode(F.concat("previous.rules", "rules")).alias("pos", "rule"),
    )
    previous_count = F.count_if(F.col("pos") < F.col("earlier"))
    current_count = F.count("*") - previous_count
    change_kind = (
        F.when(current_count == 0, "fixed")
        .when(previous_count == 0, "new")
        .otherwise("persisting")
    )
    return exploded_rules.groupBy("run_id", "rule", "issue_key", "previous_run_id").agg(
        previous_count.alias("findings_before"),
        current_count.alias("findings_now"),
        change_kind.alias("change_kind"),
    )


def _count_attempts(runs: DataFrame) -> DataFrame:
    """Count attempts up to the first pass by cohort, attempt number and `wait` (null on failure)."""
    history = with_running_aggregates(
        runs.select("issue_key", *RUN_ORDER, has_passed().alias("passed")),
        ["issue_key"],
        RUN_ORDER,
        totals={"attempts": F.lit(1), "passes": F.col("passed").cast("int")},
    )
    start_times = history.where(F.col("attempts") == 0).select(
        "issue_key", F.col("finished_at").alias("started_at")
    )
    attempts = lookup_join(
        history.where(F.col("passes") == 0), start_times, ["issue_key"], "inner"
    )
    return attempts.groupBy(
        F.trunc(utc_date("started_at"), "month").alias("cohort_month"),
        (F.col("attempts") + 1).cast("int").alias("attempt_no"),
        F.when(F.col("passed"), micros_between("started_at", "finished_at")).alias(
            "wait"
        ),
    ).count()


def attempts_until_pass(runs: DataFrame) -> DataFrame:
    """Compute ticket counts, pass counts and median time to pass per cohort and attempt number.

    Tickets are grouped into cohorts by the month of their first attempt. The median is exact and
    computed by rank, because Spark's `median` buffers an entire group in one task.
    """
    group_keys = ["cohort_month", "attempt_no"]
    wait_counts = materialize(_count_attempts(runs))
    pass_count = F.when(F.col("wait").isNotNull(), F.col("count")).otherwise(0)
    # A single running sum per cohort gives both the cumulative pass count and the wait ranks.
    ranked = with_running_aggregates(
        wait_counts,
        ["cohort_month"],
        ["attempt_no", "wait"],
        {"passes_ahead": pass_count},
    )
    attempt_totals = ranked.groupBy(*group_keys).agg(
        F.sum("count").alias("tickets"),
        F.sum(pass_count).alias("passed"),
        F.min("passes_ahead").alias("passed_earlier"),
    )
    first_attempts = wait_counts.where(F.col("attempt_no") == 1)
    cohort_sizes = first_attempts.groupBy("cohort_month").agg(
        F.sum("count").alias("cohort_size")
    )

    def wait_at_rank(rank: Column) -> Column:
        first_rank = F.col("passes_ahead") - F.col("passed_earlier")
        return F.max(F.when(first_rank <= F.floor(rank), F.col("wait")))

    passed = F.col("passed")
    median = (wait_at_rank((passed - 1) / 2) + wait_at_rank(passed / 2)) / (
        2 * _MICROS_PER_HOUR
    )
    medians = (
        lookup_join(ranked, attempt_totals, group_keys)
        .groupBy(*attempt_totals.columns)
        .agg(median.alias("median_hours"))
    )
    return lookup_join(medians, cohort_sizes, ["cohort_month"]).select(
        *group_keys,
        "tickets",
        "passed",
        ((F.col("passed_earlier") + passed) / F.col("cohort_size")).alias(
            "passed_share"
        ),
        "median_hours",
    )


def compute_project_metrics(routed_runs: DataFrame) -> DataFrame:
    """Roll up validation and report delivery metrics by project and month, by project, and overall."""
    # Keyed by grouping id, which has one bit set for each rolled-up column.
    grains = {0: "project_month", 1: "project", 3: "all"}
    per_ticket = routed_runs.groupBy(
        fill_null("project_key").alias("project_key"),
        F.substring(utc_date("finished_at").cast("string"), 1, 7).alias("run_month"),
        "issue_key",
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(has_passed()).alias("passed_runs"),
        F.sum(F.size(findings_in(*FAILING_BUCKETS))).alias("error_findings"),
        F.count_if(F.col("route").isin("oversize", "failed")).alias("undelivered"),
    )
    totals = per_ticket.rollup("project_key", "run_month").agg(
        map_values(F.grouping_id(), grains).alias("grain"),
        F.count_distinct("issue_key").alias("tickets"),
        *(F.sum(name).alias(name) for name in per_ticket.columns[3:]),
    )
    return totals.fillna("").select(
        "grain",
        "project_key",
        "run_month",
        "runs",
        "tickets",
        "passed_runs",
        (F.col("passed_runs") / F.col("runs")).alias("pass_rate"),
        "error_findings",
        "undelivered",
    )


def find_frequent_failure_sets(
    runs: DataFrame, min_support: Fraction = Fraction(1, 100), min_runs: int = 2
) -> DataFrame:
    """Find sets of rules that fail together in at least `min_runs` and `min_support` of failing runs."""
    transactions = materialize(
        runs.select(failing_rules().alias("items")).where(F.size("items") > 0)
    )
    failing_run_count = max(transactions.count(), 1)
    min_count = max(min_runs, math.ceil(min_support * failing_run_count))
    # Subtract 0.5 so that floating-point error cannot round the threshold up to the next integer.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / failing_run_count))
    return (
        fp_growth.fit(transactions)
        .freqItemsets.where(F.col("freq") >= min_count)
        .select(
            F.array_join(F.sort_array("items"), " + ").alias("rule_set"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("runs"),
            (F.col("freq") / failing_run_count).alias("support"),
        )
    )
