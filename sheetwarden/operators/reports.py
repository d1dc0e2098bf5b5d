"""Build each run's report: a cover, a summary of findings and one detail sheet per rule.

Every grouping key includes `run_id`, so once the runs are partitioned by it, the whole report is
built without another shuffle. A sheet is an array of `(name, cells)` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.cells import index_of
from sheetwarden.functions.columns import cached_expression, struct_of
from sheetwarden.functions.tab_names import tab_names
from sheetwarden.functions.text import fill_null
from sheetwarden.operators.details import (
    union_detail_tables,
    explode_table_cells,
    with_row_budget,
)
from sheetwarden.operators.findings import findings_in
from sheetwarden.operators.responses import EXPORTED_BUCKETS
from sheetwarden.options import DEFAULT_OPTIONS, Options

# Sheet names, headers and notices shared by all reports.
COVER_SHEET = "read_me"
SUMMARY_SHEET = "Validation Summary"
NOTICE_SHEET = "Detailed Findings"
DETAIL_SHEET_PREFIX = "Details - "
SUMMARY_HEADERS = {
    "severity": "Severity",
    "rule": "Rule",
    "sheet_name": "Sheet Name",
    "column_name": "Column Name",
    "message": "Message",
}
_NO_DETAILS_MESSAGE = "No detailed row-level findings generated."
_TRUNCATED_RULE = "Export Truncated"
_TRUNCATED_MESSAGE = "Detailed findings have been truncated to the first {rows} rows."


def report_name(options: Options = DEFAULT_OPTIONS) -> Column:
    """Return the file name used to attach a run's report to its ticket."""
    return F.concat(F.lit(options.report_prefix), "issue_key", F.lit(".xlsx"))


@cached_expression
def cover_text(options: Options = DEFAULT_OPTIONS) -> Column:
    """Format a run's provenance for the cover sheet: file names, validation date and versions."""
    metadata = {
        "File Name": report_name(options),
        "Dataset file": F.col("file_name"),
        "Validation Date": F.col("validation_date"),
        "Service Version": F.lit(options.service_version),
        "Validator Version": F.col("validator_version"),
        "Spec Version": F.col("spec_version"),
    }
    lines = [
        F.concat(F.lit(f"{label}: "), fill_null(v, "unknown"))
        for label, v in metadata.items()
    ]
    return F.concat_ws("\n", F.lit("Details"), *lines)


def build_report_contents(
    runs: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Replace each run's `findings` with its report contents, preserving the other columns.

    `summary` has one row per exported finding, preceded by a notice if the run is `truncated`.
    `details` has each rule's `(rule, table)` within the row budget, and `detail_names` has their
    sheet names. If the findings have no `detail_table` field, only the tables are omitted.
    """
    run_cols = [name for name in runs.columns if name != "findings"]
    exported = F.posexplode_outer(findings_in(*EXPORTED_BUCKETS)).alias(
        "position", "finding"
    )
    findings = runs.select(*run_cols, exported).select(
        *run_cols, "position", "finding.*"
    )
    has_tables = "detail_table" in findings.columns

    summary_line = _summary_line(
        F.col("position"),
        severity=F.col("severity"),
        rule=F.col("rule"),
        sheet_name=fill_null("sheet_name"),
        column_name=fill_null("column_name"),
        message=F.col("message"),
    )
    detail_part = F.struct(
        "position", "kept_rows", *(["detail_table"] if has_tables else [])
    )
    in_budget = F.col("rows_before") < options.max_detail_rows
    per_rule = (
        with_row_budget(findings, options)
        .groupBy(*run_cols, "rule")
        .agg(
            F.collect_list(F.when(F.col("position").isNotNull(), summary_line)).alias(
                "lines"
            ),
            F.sort_array(F.collect_list(F.when(in_budget, detail_part))).alias("parts"),
            F.bool_or("overflows").alias("overflows"),
        )
    )

    first_position = F.get("parts", 0)["position"]
    table_field = {"table": union_detail_tables(F.col("parts"))} if has_tables else {}
    detail = struct_of(position=first_position, rule="rule", **table_field)
    per_run = per_rule.groupBy(*run_cols).agg(
        F.sort_array(F.flatten(F.collect_list("lines"))).alias("summary"),
        F.sort_array(F.collect_list(F.when(first_position.isNotNull(), detail))).alias(
            "details"
        ),
        F.bool_or("overflows").eqNullSafe(True).alias("truncated"),
    )
    summary_with_notice = F.concat(F.array(_truncation_notice(options)), "summary")
    return per_run.withColumns(
        {
            "summary": F.when(F.col("truncated"), summary_with_notice).otherwise(
                F.col("summary")
            ),
            "detail_names": tab_names("details.rule", DETAIL_SHEET_PREFIX),
        }
    )


def _summary_line(position: Column, **fields: Column) -> Column:
    return struct_of(
        position=position, **{name: fields[name] for name in SUMMARY_HEADERS}
    )


@cached_expression
def _truncation_notice(options: Options) -> Column:
    return _summary_line(
        F.lit(-1),
        severity=F.lit("WARNING"),
        rule=F.lit(_TRUNCATED_RULE),
        sheet_name=F.lit(""),
        column_name=F.lit(""),
        message=F.lit(_TRUNCATED_MESSAGE.format(rows=options.max_detail_rows)),
    )


def build_summary_rows(
    runs: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the rows of each report's summary sheet."""
    contents = build_report_contents(runs.select("run_id", "findings"), options)
    lines = contents.select(
        "run_id", F.posexplode_outer("summary").alias("pos", "line")
    )
    return lines.dropna(subset="pos").select(
        "run_id",
        (F.col("pos") + 1).cast("bigint").alias("row_no"),
        *(f"line.{name}" for name in SUMMARY_HEADERS),
    )


def build_detail_sheets(
    runs: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per run and rule that has a detail sheet, with its number, name and `table`."""
    contents = build_report_contents(runs.select("run_id", "findings"), options)
    exploded_sheet = F.posexplode(F.arrays_zip("details", "detail_names")).alias(
        "pos", "sheet"
    )
    sheets = contents.select("run_id", exploded_sheet).select(
        "run_id",
        "sheet.details.*",
        (F.col("pos") + 1).alias("rule_no"),
        F.col("sheet.detail_names").alias("sheet_name"),
    )
    return sheets.drop("position")


def pivot_details(tables: DataFrame, columns: list[str]) -> DataFrame:
    """Explode `get_rule_details` tables into rows, with a `detail_<name>` per requested column."""

    def get_cells(name: str) -> Column:
        return F.coalesce(F.get("table.cells", index_of("table.name", name)), F.array())

    # Also zip in the first column, to preserve rows that have none of the requested columns.
    rows = F.arrays_zip(
        F.col("table")[0]["cells"].alias("any"),
        *(get_cells(name).alias(f"c{index}") for index, name in enumerate(columns)),
    )
    exploded = tables.select("run_id", F.posexplode(rows))
    return exploded.select(
        "run_id",
        (F.col("pos") + 1).cast("bigint").alias("row_no"),
        *(
            F.col(f"col.c{index}").alias(f"detail_{name}")
            for index, name in enumerate(columns)
        ),
    )


def build_reports(runs: DataFrame, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Return one row per run with its `report_name` and `sheets`, a `(sheet_name, table)` array.

    If there are no findings to export, the report contains only an empty summary. Otherwise it
    contains the cover, the summary, and either the detail sheets or a notice that there are none.
    """
    runs_with_cover = runs.select(
        "run_id",
        report_name(options).alias("report_name"),
        cover_text(options).alias("cover_text"),
        "findings",
    )
    contents = build_report_contents(runs_with_cover, options)
    return contents.select("run_id", "report_name", _layout_sheets().alias("sheets"))


@cached_expression
def _layout_sheets() -> Column:
    cover = _build_sheet(COVER_SHEET, {None: F.array("cover_text")})
    cells_by_header = {
        header: F.col(f"summary.{name}") for name, header in SUMMARY_HEADERS.items()
    }
    summary = _build_sheet(SUMMARY_SHEET, cells_by_header)
    notice = _build_sheet(NOTICE_SHEET, {"Notice": F.array(F.lit(_NO_DETAILS_MESSAGE))})
    details = F.zip_with(
        "detail_names",
        "details.table",
        lambda name, table: struct_of(sheet_name=name, table=table),
    )
    return (
        F.when(F.size("summary") == 0, F.array(summary))
        .when(F.size("details") == 0, F.array(cover, summary, notice))
        .otherwise(F.concat(F.array(cover, summary), details))
    )


def _build_sheet(name: str, cells_by_header: dict[str | None, Column]) -> Column:
    columns = [
        struct_of(name=F.lit(header).cast("string"), cells=cells)
        for header, cells in cells_by_header.items()
    ]
    return struct_of(sheet_name=F.lit(name), table=F.array(*columns))


def explode_report_sheets(
    reports: DataFrame, key_cols: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Return one row per sheet with its `column_names`, `data_rows` count and `table`."""
    exploded = reports.select(
        *key_cols, F.posexplode_outer("sheets").alias("pos", "sheet")
    )
    return exploded.select(
        *key_cols,
        (F.col("pos") + 1).alias("sheet_no"),
        "sheet.sheet_name",
        F.array_compact("sheet.table.name").alias("column_names"),
        F.size(F.col("sheet.table")[0]["cells"]).cast("bigint").alias("data_rows"),
        "sheet.table",
    )


def explode_report_cells(
    sheets: DataFrame, key_cols: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Explode the output of `explode_report_sheets` into one row per cell.

    Row 0 holds the headers. The cover sheet has no header row.
    """
    sheet_key = [*key_cols, "sheet_no", "sheet_name"]
    return explode_table_cells(sheets, sheet_key, "table", headers=True).drop(
        "column_name"
    )
