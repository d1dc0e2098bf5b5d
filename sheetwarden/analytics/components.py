"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the component size rather than with its diameter, and the
number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.operators.skew import lookup_join
from sheetwarden.sources.workspace import materialize, release_materialized


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the root of its connected component, which is the smallest reachable id.

    Input and output edges are `(node, parent)` with `parent < node`. Roots have no output row.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release_materialized(previous_edges)
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.array(
        struct_of(node="node", other="parent"), struct_of(node="parent", other="node")
    )
    return edges.select(F.inline(both_directions))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("parent").alias("least")
    )
    joined = lookup_join(edges.withColumnRenamed("parent", "via"), min_parents, ["via"])
    return joined.select("node", F.coalesce("least", "via").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(edges, min_parents, ["node"], "inner")
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    is_unconverged = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.where("unsettled").isEmpty()
