"""Dataset lineage derived from shared records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.analytics.components import find_component_roots
from sheetwarden.functions.columns import struct_of
from sheetwarden.functions.text import strip_to_null
from sheetwarden.operators.cleaning import align_records, with_shared_columns
from sheetwarden.operators.datasets import CLEAN, RAW, Datasets
from sheetwarden.operators.skew import lookup_join, with_running_aggregates
from sheetwarden.sources.workspace import materialize

_ARRIVAL_ORDER = ("landed_at", "file_id")


def _with_ticket_metadata(sheets: DataFrame, datasets: Datasets) -> DataFrame:
    return lookup_join(
        sheets,
        datasets.files.select("issue_key", *_ARRIVAL_ORDER),
        ["file_id"],
        "inner",
    )


def compare_versions(datasets: Datasets) -> DataFrame:
    """Count added, removed and changed records between consecutive versions of a ticket's clean data."""
    versions = _with_ticket_metadata(
        datasets.sole_sheets(CLEAN).where(F.col("key_index") >= 0), datasets
    )
    sheet = F.struct("file_id", "sheet_name", "blocks", "header", "key_index")
    with_previous = with_running_aggregates(
        versions.select("issue_key", *_ARRIVAL_ORDER, sheet.alias("after")),
        ["issue_key"],
        _ARRIVAL_ORDER,
        latest={"before": F.col("after")},
    )
    pairs = materialize(with_shared_columns(with_previous.dropna(subset="before")))

    before, after = F.col("before"), F.col("after")
    cell_matches = F.zip_with(
        before,
        after,
        lambda old, new: strip_to_null(old).eqNullSafe(strip_to_null(new)),
    )
    change_counts = (
        align_records(datasets, pairs, ["file_id"])
        .withColumn(
            "changes",
            F.when(before != after, F.size(F.array_remove(cell_matches, True))),
        )
        .groupBy("file_id")
        .agg(
            F.count_if(before.isNull()).alias("added_records"),
            F.count_if(after.isNull()).alias("removed_records"),
            F.count_if(F.col("changes") > 0).alias("changed_records"),
            F.sum("changes").alias("changed_cells"),
        )
    )
    compared_files = pairs.select(
        "file_id", "issue_key", before["file_id"].alias("previous_file_id")
    )
    return compared_files.join(change_counts, "file_id", "left").fillna(0)


def find_reused_records(datasets: Datasets) -> DataFrame:
    """Find datasets with clean records first seen on another ticket, and their main source file."""
    file_records = (
        datasets.keyed_rows(_with_ticket_metadata(datasets.matching(CLEAN), datasets))
        .select("record_id", "issue_key", *_ARRIVAL_ORDER)
        .distinct()
    )
    origins = (
        file_records.groupBy("record_id")
        .agg(
            F.min(F.struct(*_ARRIVAL_ORDER, "issue_key")).alias("origin"),
            (F.min("issue_key") < F.max("issue_key")).alias("crosses_tickets"),
        )
        .where("crosses_tickets")
    )
    origin_id = F.when(
        F.col("origin.issue_key") != F.col("issue_key"), F.col("origin.file_id")
    )
    is_reused = F.col("origin_id").isNotNull()
    origin_sort_key = struct_of(records="count", precedence=F.bitwise_not("origin_id"))
    total_count = F.sum("count")
    reused_count = F.sum(F.when(is_reused, F.col("count")))
    return (
        lookup_join(file_records, origins, ["record_id"])
        .groupBy("file_id", "issue_key", origin_id.alias("origin_id"))
        .count()
        .groupBy("file_id", "issue_key")
        .agg(
            total_count.alias("record_count"),
            reused_count.alias("reused_count"),
            (reused_count / total_count).alias("reused_share"),
            F.max_by("origin_id", F.when(is_reused, origin_sort_key)).alias(
                "main_origin_id"
            ),
        )
        .dropna(subset="reused_count")
    )


def group_related_datasets(datasets: Datasets) -> DataFrame:
    """Group datasets that share raw or clean record ids, directly or transitively."""
    file_records = materialize(
        datasets.keyed_rows(datasets.matching(RAW, CLEAN))
        .select("record_id", "file_id")
        .distinct()
    )
    # Link each file containing a record to the lowest such file id to avoid generating all pairs.
    shared_records = (
        file_records.groupBy("record_id")
        .agg(F.min("file_id").alias("parent"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    edges = (
        lookup_join(file_records, shared_records, ["record_id"], "inner")
        .where(F.col("file_id") > F.col("parent"))
        .select(F.col("file_id").alias("node"), "parent")
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "file_id")
    members = (
        datasets.files.join(
            file_records.select("file_id").distinct(), "file_id", "left_semi"
        )
        .join(roots, "file_id", "left")
        .select(
            "file_id", "issue_key", F.coalesce("parent", "file_id").alias("family_id")
        )
    )
    family_sizes = members.groupBy("family_id").agg(
        F.count("*").alias("family_files"),
        F.count_distinct("issue_key").alias("family_tickets"),
    )
    return lookup_join(members, family_sizes, ["family_id"], "inner").drop("issue_key")
