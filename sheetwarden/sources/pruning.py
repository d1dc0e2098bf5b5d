"""Range filters for predicate pushdown on ID columns.

A join condition is not pushed down to a Parquet scan, but a filter is: it prunes partitions by
value, and row groups and pages by their statistics. An arbitrarily large set of IDs is therefore
summarised as a few covering ranges. The exact join is still required afterwards.
"""

from __future__ import annotations

import heapq
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# IDs are aggregated into equal-width slices to limit the number of rows collected to the driver.
_NUM_SLICES = 4096


def compute_covering_ranges(
    df: DataFrame, column: str, max_ranges: int = 32
) -> list[tuple[int, int]]:
    """Return sorted inclusive ranges covering every ID in `column`, split at the largest gaps."""
    bounds = F.min(column), F.max(column)
    ids_df = df.select(column).dropna()
    min_id, max_id = ids_df.agg(*bounds).first()
    if min_id is None:
        return []
    slice_no = F.expr(f"`{column}` div {(max_id - min_id) // _NUM_SLICES + 1:d}")
    slice_bounds = sorted(
        tuple(row[1:]) for row in ids_df.groupBy(slice_no).agg(*bounds).collect()
    )
    gaps = {
        i: slice_bounds[i][0] - slice_bounds[i - 1][1] - 1
        for i in range(1, len(slice_bounds))
    }
    split_indices = sorted(
        heapq.nlargest(max_ranges - 1, filter(gaps.get, gaps), key=gaps.get)
    )
    index_ranges = itertools.pairwise([0, *split_indices, len(slice_bounds)])
    return [
        (slice_bounds[start][0], slice_bounds[end - 1][1])
        for start, end in index_ranges
    ]


def build_id_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a pushdown filter on `column` that matches a superset of the IDs in `df`."""
    ranges = compute_covering_ranges(df, column)
    predicates = (
        f"`{column}` >= {low:d} AND `{column}` <= {high:d}" for low, high in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")
