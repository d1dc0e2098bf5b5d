"""Extract row-level details from findings and apply the per-report row budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.operators.findings import get_exported_findings
from sheetwarden.options import DEFAULT_OPTIONS, Options

_FINDING_KEY = ("run_id", "bucket", "seq", "rule")


def explode_table_cells(
    tables: DataFrame, key_columns: list[str], table_column: str, headers: bool
) -> DataFrame:
    """Explode an array of `(name, cells)` columns into cells. If `headers`, emit names as row 0."""
    columns = tables.select(
        *key_columns, F.posexplode(table_column).alias("col_pos", "column")
    )
    texts = F.concat(F.array("column.name"), "column.cells")
    cells = columns.select(
        *key_columns,
        (F.col("col_pos") + 1).alias("col_no"),
        F.col("column.name").alias("column_name"),
        texts.alias("texts"),
    ).select(
        *key_columns,
        "col_no",
        "column_name",
        F.posexplode_outer("texts").alias("row", "cell_text"),
    )
    include_header = F.lit(headers) & F.col("column_name").isNotNull()
    return cells.where((F.col("row") > 0) | include_header).select(
        *key_columns,
        F.col("row").cast("bigint").alias("row_no"),
        "col_no",
        "column_name",
        "cell_text",
    )


def explode_detail_cells(runs: DataFrame) -> DataFrame:
    """Return one row per detail table cell of each exported finding, ignoring the row budget."""
    detailed_findings = get_exported_findings(runs).dropna(subset="detail_rows")
    return explode_table_cells(
        detailed_findings, list(_FINDING_KEY), "detail_table", headers=False
    )


def with_row_budget(
    findings: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Allocate each run's row budget to its findings in `position` order.

    Adds `rows_before`, `kept_rows` and `overflows`, all null for findings with no detail table.
    Filling the budget exactly is not an overflow, but any later finding with a detail table is.
    """
    budget = options.max_detail_rows
    detail_rows = F.col("detail_rows")
    rows_before = F.col("rows_before")
    run_window = Window.partitionBy("run_id").orderBy("position")
    kept_rows = F.greatest(F.least(detail_rows, budget - rows_before), F.lit(0))
    return findings.withColumn(
        "rows_before", F.sum(detail_rows).over(run_window) - detail_rows
    ).withColumns(
        {
            "kept_rows": F.when(detail_rows.isNotNull(), kept_rows),
            "overflows": (rows_before >= budget) | (rows_before + detail_rows > budget),
        }
    )


def summarize_detail_budget(
    runs: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each detail table's total and kept row counts, and whether its report is truncated."""
    detailed_findings = get_exported_findings(runs).dropna(subset="detail_rows")
    truncated = F.bool_or("overflows").over(Window.partitionBy("run_id"))
    return with_row_budget(detailed_findings, options).select(
        *_FINDING_KEY,
        "detail_rows",
        "rows_before",
        "kept_rows",
        truncated.alias("run_truncated"),
    )


def get_rule_details(
    runs: DataFrame, rule: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return a rule's detail `table` per report. Only row counts are shuffled for other rules."""
    is_target_rule = F.col("rule") == rule
    findings = get_exported_findings(runs).dropna(subset="detail_rows")
    pruned = findings.withColumn(
        "detail_table", F.when(is_target_rule, F.col("detail_table"))
    )
    parts = F.sort_array(
        F.collect_list(F.struct("position", "kept_rows", "detail_table"))
    )
    return (
        with_row_budget(pruned, options)
        .where(is_target_rule & (F.col("rows_before") < options.max_detail_rows))
        .groupBy("run_id")
        .agg(parts.alias("parts"))
        .select("run_id", union_detail_tables(F.col("parts")).alias("table"))
    )


def union_detail_tables(parts: Column) -> Column:
    """Union an array of `(kept_rows, detail_table)` into one table, aligning columns by name.

    Columns keep their first-seen order. Columns missing from a part are filled with nulls.
    """

    def get_column_cells(part: Column, name: Column) -> Column:
        num_rows = part["kept_rows"].cast("int")
        cells = F.get(
            F.filter(part["detail_table"], lambda column: column["name"] == name), 0
        )["cells"]
        return F.coalesce(
            F.slice(cells, 1, num_rows),
            F.array_repeat(F.lit(None).cast("string"), num_rows),
        )

    def union_column(name: Column) -> Column:
        cell_arrays = F.transform(parts, lambda part: get_column_cells(part, name))
        return struct_of(name=name, cells=F.flatten(cell_arrays))

    names = F.flatten(F.transform(parts, lambda part: part["detail_table"]["name"]))
    return F.transform(F.array_distinct(names), union_column)
