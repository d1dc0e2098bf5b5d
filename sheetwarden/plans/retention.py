"""Apply a retention window to the log table while keeping daily totals for the full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.functions.times import utc_date
from sheetwarden.operators.logs import get_well_formed_lines
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.sources.partitioned import (
    PartitionedTables,
    PartitionRewrite,
    get_partition_names,
)
from sheetwarden.sources.sinks import run_concurrently
from sheetwarden.sources.workspace import materialize, scratch_scope

DAILY_TOTALS_KEY = ("log_day", "logger", "log_level")

# Counted IDs are stored as a bitmap of 64-bit words. Each block covers 2^20 consecutive words, and
# block numbers wrap around.
_ID_BITMAP_EXPRS = {
    "word": "shiftright(line_id, 6)",
    "bits": "shiftleft(1L, int(line_id & 63))",
    "id_block": "pmod(shiftright(line_id, 26), 4096)",
}


def get_retention_tables(spark: SparkSession, output: str) -> PartitionedTables:
    """Return the tables maintained by `load_log_lines`.

    * `lines`: the full well-formed lines within the retention window, partitioned by `log_day`.
    * `daily_totals`: the `line_count` and `max_ms` of all lines ever loaded, by `DAILY_TOTALS_KEY`.
    * `counted_ids`: a bitmap of line IDs, used to deduplicate lines even after they expire.
    """
    return PartitionedTables(spark, output, "retention")


def load_log_lines(
    logs: DataFrame, output: str, options: Options = DEFAULT_OPTIONS
) -> PartitionedTables:
    """Load raw log lines into the retention tables and drop expired days.

    The watermark is the maximum `ingested_at` loaded so far. A UTC day expires once it is more than
    `options.log_days` before the watermark's day. Lines that are already expired on arrival count
    only towards the totals.

    Lines are deduplicated by `line_id`, so loads may overlap and arrive in any order. Each load is
    atomic and rewrites only the day partitions that receive new lines or expire.
    """
    tables = get_retention_tables(logs.sparkSession, output)
    tables.recover()
    bitmap_columns = {name: F.expr(expr) for name, expr in _ID_BITMAP_EXPRS.items()}
    watermark, id_blocks = logs.agg(
        F.greatest(
            F.max(F.unix_date(utc_date("ingested_at"))),
            F.lit(tables.notes().get("clock")),
        ),
        F.collect_set(bitmap_columns["id_block"].cast("string")),
    ).first()
    is_expired = (
        F.unix_date("log_day") < F.lit(watermark).cast("bigint") - options.log_days
    )

    with scratch_scope():
        lines = get_well_formed_lines(logs).drop(
            "well_formed", "redacted_line", "secure_link"
        )
        lines = lines.withColumns({"log_day": utc_date("logged_at"), **bitmap_columns})
        counted_ids = tables.read(
            "counted_ids", id_blocks, like=lines.select(*bitmap_columns)
        )
        seen_bits = counted_ids.select("word", F.col("bits").alias("earlier"))
        is_new = F.zeroifnull("earlier").bitwiseAND(F.col("bits")) == 0
        new_lines = materialize(
            lines.join(seen_bits, "word", "left").where(is_new).drop("earlier")
        )
        lines_rewrite, totals_rewrite, ids_rewrite = run_concurrently(
            logs.sparkSession,
            lambda: _build_lines_rewrite(
                tables, new_lines.drop(*bitmap_columns), is_expired
            ),
            lambda: _build_totals_rewrite(tables, new_lines),
            lambda: _build_ids_rewrite(tables, new_lines.select(*bitmap_columns)),
        )
        tables.rewrite(
            {
                "lines": lines_rewrite,
                "daily_totals": totals_rewrite,
                "counted_ids": ids_rewrite,
            },
            clock=watermark,
        )
    return tables


def _build_lines_rewrite(
    tables: PartitionedTables, new_lines: DataFrame, is_expired: Column
) -> PartitionRewrite:
    to_insert = new_lines.where(~is_expired)
    to_expire = tables.read("lines", like=new_lines).where(is_expired)
    days = get_partition_names(to_insert.unionByName(to_expire), "log_day")
    retained = tables.read("lines", days, like=new_lines).where(~is_expired)
    return PartitionRewrite(
        retained.unionByName(to_insert), "log_day", days, ["logged_at"]
    )


def _build_totals_rewrite(
    tables: PartitionedTables, new_lines: DataFrame
) -> PartitionRewrite:
    days = get_partition_names(new_lines, "log_day")
    increments = new_lines.selectExpr(
        *DAILY_TOTALS_KEY, "1L AS line_count", "duration_ms AS max_ms"
    )
    totals = (
        increments.unionByName(tables.read("daily_totals", days, like=increments))
        .groupBy(*DAILY_TOTALS_KEY)
        .agg(F.sum("line_count").alias("line_count"), F.max("max_ms").alias("max_ms"))
    )
    return PartitionRewrite(totals, "log_day", days)


def _build_ids_rewrite(
    tables: PartitionedTables, new_ids: DataFrame
) -> PartitionRewrite:
    id_blocks = get_partition_names(new_ids, "id_block")
    bitmap_words = new_ids.unionByName(
        tables.read("counted_ids", id_blocks, like=new_ids)
    )
    merged = bitmap_words.groupBy("word", "id_block").agg(
        F.bit_or("bits").alias("bits")
    )
    return PartitionRewrite(merged, "id_block", id_blocks, ["word"])
