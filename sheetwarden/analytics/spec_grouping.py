"""Cluster datasets without a spec into proposed types and sheets, using only their headers."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwarden.analytics.components import find_component_roots
from sheetwarden.functions.text import folded, fill_null
from sheetwarden.operators.datasets import SHEET_KEY, Datasets
from sheetwarden.operators.skew import lookup_join
from sheetwarden.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum Jaccard similarity for two sets of column names to be considered similar.
_MIN_JACCARD_PERCENT = 60
_ALIAS_KEY = ["proposed_type", "alias"]


def assign_sheets(datasets: Datasets) -> DataFrame:
    """Assign a `proposed_type`, `alias` and `sheet` to each sheet of the datasets without a spec.

    Datasets share a type if their column sets are similar, directly or transitively. Each type is
    named after its lowest file id. `alias` is the normalised sheet name. Aliases that usually have
    similar columns and rarely co-occur in a dataset map to the same `sheet`, which is named after
    the most frequent alias.
    """
    sheets = materialize(
        lookup_join(
            datasets.sheets, datasets.specs, ["dataset_type"], "left_anti"
        ).select(
            *SHEET_KEY,
            fill_null(folded("sheet_name")).alias("alias"),
            F.array_compact("header").alias("columns"),
        )
    )
    typed_sheets = materialize(
        lookup_join(sheets, _propose_dataset_types(sheets), ["file_id"], "inner")
    )
    return lookup_join(
        typed_sheets, _cluster_aliases_by_type(typed_sheets), _ALIAS_KEY, "inner"
    ).select(*SHEET_KEY, *_ALIAS_KEY, "sheet")


def _propose_dataset_types(sheets: DataFrame) -> DataFrame:
    all_columns = F.sort_array(F.array_distinct(F.flatten(F.collect_set("columns"))))
    files = sheets.groupBy("file_id").agg(all_columns.alias("columns"))
    # Deduplicate before comparing: a survey has few distinct column sets regardless of file count.
    column_sets = materialize(
        files.groupBy("columns").agg(F.min("file_id").alias("node"))
    )
    clustered_sets = column_sets.join(
        _cluster_column_sets(column_sets), "node", "left"
    ).where("size(columns) > 0")
    root_id = F.coalesce("parent", "node", "file_id")
    proposed_type = F.format_string("proposed_%d", root_id).alias("proposed_type")
    return lookup_join(files, clustered_sets, ["columns"]).select(
        "file_id", proposed_type
    )


def _cluster_column_sets(column_sets: DataFrame) -> DataFrame:
    """Cluster column sets by Jaccard similarity, using prefix filtering to limit candidate pairs.

    Similar sets must share one of their rarest columns, so these columns serve as blocking keys.
    The first pass compares each set only with the lowest-id set in its block, which connects most
    of a survey at linear cost. The second pass compares sets outside the block's largest component
    with the sets in the block that they are not yet connected to.
    """
    exploded_columns = column_sets.select(
        "node", F.size("columns").alias("size"), F.explode("columns").alias("name")
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("node").orderBy("count", "name")
    )
    prefixes = materialize(
        lookup_join(
            exploded_columns,
            exploded_columns.groupBy("name").count(),
            ["name"],
            "inner",
        )
        .withColumn("rarity", rarity_rank)
        .where(
            100 * (F.col("rarity") - 1) <= (100 - _MIN_JACCARD_PERCENT) * F.col("size")
        )
        .select("name", "node")
    )
    min_nodes = prefixes.groupBy("name").agg(F.min("node").alias("parent"))
    roots = find_component_roots(
        _filter_similar_pairs(
            lookup_join(prefixes, min_nodes, ["name"], "inner"), column_sets
        )
    )

    component_id = F.coalesce("parent", "node").alias("group")
    with_component = prefixes.join(roots, "node", "left").select(
        "name", "node", component_id
    )
    largest_components = with_component.groupBy("name").agg(
        F.mode("group", deterministic=True).alias("group")
    )
    outside_largest = lookup_join(
        with_component, largest_components, ["name", "group"], "left_anti"
    )
    candidates = lookup_join(
        with_component,
        outside_largest.toDF("name", "parent", "other"),
        ["name"],
        "inner",
    )
    return find_component_roots(
        roots.union(
            _filter_similar_pairs(candidates.where("group != other"), column_sets)
        )
    )


def _filter_similar_pairs(candidates: DataFrame, column_sets: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "parent").alias("node"), F.least(
        "node", "parent"
    ).alias("parent")
    pairs = lookup_join(
        candidates.where("node != parent").select(*endpoints).distinct(),
        column_sets,
        ["node"],
        "inner",
    )
    set_pairs = lookup_join(
        pairs, column_sets.toDF("others", "parent"), ["parent"], "inner"
    )
    intersection_size, union_size = (
        F.size(set_op("columns", "others"))
        for set_op in (F.array_intersect, F.array_union)
    )
    return set_pairs.where(
        100 * intersection_size >= _MIN_JACCARD_PERCENT * union_size
    ).select("node", "parent")


def _cluster_aliases_by_type(typed_sheets: DataFrame) -> DataFrame:
    """Cluster the aliases within each proposed type.

    Inputs are pre-aggregated, so each type's task receives only its distinct aliases and alias
    combinations rather than one row per file.
    """
    alias_counts = typed_sheets.groupBy(*_ALIAS_KEY).agg(F.count("*").alias("sheets"))
    column_counts = (
        typed_sheets.select(*_ALIAS_KEY, F.explode("columns").alias("name"))
        .groupBy(*_ALIAS_KEY, "name")
        .count()
    )
    usual_columns = lookup_join(column_counts, alias_counts, _ALIAS_KEY, "inner").where(
        "2 * count >= sheets"
    )
    alias_set = F.sort_array(F.collect_set("alias")).alias("aliases")
    files = typed_sheets.groupBy("proposed_type", "file_id").agg(alias_set)
    layouts = materialize(files.groupBy("proposed_type", "aliases").count())
    by_type = layouts.groupBy("proposed_type").cogroup(
        usual_columns.groupBy("proposed_type")
    )
    return by_type.applyInArrow(
        _cluster_aliases, "proposed_type string, alias string, sheet string"
    )


def _cluster_aliases(
    key: tuple[pa.Scalar, ...], layouts: pa.Table, usual_columns: pa.Table
) -> pa.Table:
    """Greedily cluster one type's aliases, most frequent first.

    Each alias joins the similar cluster it co-occurs with least, provided they co-occur in fewer
    than half of the alias's files. Otherwise it starts a new cluster.
    """
    file_counts = layouts["count"].to_pylist()
    layouts_by_alias: dict[str, set[int]] = {}
    for layout_id, aliases in enumerate(layouts["aliases"].to_pylist()):
        for alias in aliases:
            layouts_by_alias.setdefault(alias, set()).add(layout_id)
    columns_by_alias: dict[str, set[str]] = {alias: set() for alias in layouts_by_alias}
    for column in usual_columns.to_pylist():
        columns_by_alias[column["alias"]].add(column["name"])

    def count_files(layout_ids: set[int]) -> int:
        return sum(file_counts[layout_id] for layout_id in layout_ids)

    def is_similar(left: set[str], right: set[str]) -> bool:
        return bool(left) and 100 * len(left & right) >= _MIN_JACCARD_PERCENT * len(
            left | right
        )

    clusters: dict[str, set[int]] = {}
    rows = []
    for alias, alias_layouts in sorted(
        layouts_by_alias.items(), key=lambda item: (-count_files(item[1]), item[0])
    ):
        overlaps = {
            name: count_files(clusters[name] & alias_layouts)
            for name in clusters
            if is_similar(columns_by_alias[name], columns_by_alias[alias])
        }
        sheet = min(
            (
                name
                for name in overlaps
                if 2 * overlaps[name] < count_files(alias_layouts)
            ),
            key=overlaps.get,
            default=alias,
        )
        clusters.setdefault(sheet, set()).update(alias_layouts)
        rows.append({"proposed_type": key[0].as_py(), "alias": alias, "sheet": sheet})
    return pa.Table.from_pylist(rows)
