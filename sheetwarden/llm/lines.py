"""Deduplicate repeated runs of lines across a corpus, using only DataFrame functions.

Each text becomes a sequence of line ids, and `prefix_doubling` sorts all their suffixes. The
occurrences of a run of `n` lines then form one suffix array interval in which every longest common
prefix (LCP) is at least `n`. All but the earliest member of an interval are duplicates.

The larger of a suffix's LCPs with its two neighbours gives the longest repeated run starting there.
That run is maximal unless the previous run covers it. Its duplicate lines are the union of the
shortest deletable runs within it, so intervals are built for those lengths only. Texts are
shuffled once, to join them with their deleted line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwarden.functions.columns import let, struct_of
from sheetwarden.llm.frames import checkpoint, document_key, document_sort_key
from sheetwarden.llm.prefix_doubling import build_lcp_array, rank_suffixes
from sheetwarden.operators.skew import lookup_join, with_running_aggregates
from sheetwarden.sources.workspace import release_materialized

_INLINE_WHITESPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 40, output: str = "lines"
) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each full `text`.

    By default every duplicate line is removed, however short. With a larger `min_lines`, a run is
    removed only if it has at least that many lines or `min_chars` characters.

    Lines are split on line feeds and compared exactly. Blank lines are ignored when comparing, and
    removed only inside a deleted run. A line's first occurrence is always kept. Corpus order is by
    `doc_id`, nulls last, then by line number. Rows sharing an id are ordered by a hash of their
    text and then of all their columns, so only one of a set of duplicate rows keeps its lines.

    All rows and columns are preserved; null or empty texts are unchanged, and empty input gives
    empty output. A task needs memory of about 10 times the size of the longest text, and each
    doubling of the longest repeated run adds one pass. Adds or replaces the struct column `output`:

    - `deleted`: the sorted, 0-based numbers of the deleted lines.
    - `runs`: the maximal runs that also occur elsewhere, sorted and possibly overlapping. Each
      has its starting `line` number and its `length` in non-blank lines.
    - `longest_repeat`: the maximum run length, or 0 if there are no runs.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    sequences_df = checkpoint(_build_line_sequences(docs, min_chars))
    lines_df = sequences_df.select("seq", F.posexplode("lines").alias("pos", "line"))
    suffixes_df = rank_suffixes(lines_df.select("seq", "pos", "line.*"))
    duplicates_df = _find_duplicate_lines(suffixes_df, min_lines, min_chars)
    edits_df = checkpoint(
        duplicates_df.join(sequences_df.select("seq", "key", "is_repeat"), "seq")
    )
    keyed_df = _with_document_keys(docs, sequences_df.where("is_repeat").select("key"))
    release_materialized(sequences_df, suffixes_df)

    deleted = F.coalesce("deleted", F.array().cast("array<int>"))
    deduplicated_text = F.when(F.size(deleted) > 0, _delete_lines("doc.text", deleted))
    runs = F.coalesce("runs", F.array().cast("array<struct<line: int, length: int>>"))
    longest_repeat = F.zeroifnull(F.array_max(runs["length"]))
    report = struct_of(deleted=deleted, runs=runs, longest_repeat=longest_repeat)
    edited_doc = F.col("doc").withField(
        "text", F.coalesce(deduplicated_text, "doc.text")
    )
    doc_with_report = edited_doc.withField(f"`{output}`", report).alias("doc")
    # A shuffle hash join avoids sorting the texts. It also prevents an automatic broadcast: the
    # planner only sees the edits' stored size, and they are many times larger once decompressed.
    joined_df = lookup_join(
        keyed_df, edits_df.hint("shuffle_hash"), ["key", "is_repeat"]
    )
    return joined_df.select(doc_with_report).select("doc.*")


def _with_document_keys(docs: DataFrame, duplicate_keys_df: DataFrame) -> DataFrame:
    """Wrap each row as `doc`, add its `key`, and set `is_repeat` on all but one row per key."""
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("doc"))
    if duplicate_keys_df.isEmpty():
        return keyed_df.withColumn("is_repeat", F.lit(False))
    keys_df = checkpoint(duplicate_keys_df)
    unique_df = lookup_join(keyed_df, keys_df, ["key"], "left_anti").withColumn(
        "is_repeat", F.lit(False)
    )

    # Cast to string so that the row can be hashed regardless of its column types.
    row_hash = F.xxhash64(F.col("doc").cast("string"))
    sort_key = struct_of(row_hash=row_hash, number=F.monotonically_increasing_id())
    # Checkpoint because identical rows differ only in the nondeterministic id assigned here.
    duplicates_df = checkpoint(
        lookup_join(keyed_df, keys_df, ["key"], "left_semi").withColumn(
            "place", sort_key
        )
    )
    first_rows_df = duplicates_df.groupBy("key").agg(F.min("place").alias("first"))
    is_repeat = (F.col("place") != F.col("first")).alias("is_repeat")
    return unique_df.unionByName(
        lookup_join(duplicates_df, first_rows_df, ["key"]).select(
            "key", "doc", is_repeat
        )
    )


def _build_line_sequences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each document's non-blank lines, with a `seq` id that increases in corpus order.

    Each line is represented by a 128-bit hash and a character count capped at `min_chars`. All
    duplicate rows of a key lose the same lines, so they share one sequence flagged `is_repeat`.
    """

    def encode_line(line: Column, line_no: Column) -> Column:
        symbol = struct_of(low=F.xxhash64(line), high=F.xxhash64(F.lit(1), line))
        chars = F.char_length(F.left(line, F.lit(min_chars)))
        is_non_blank = F.ltrim(line, F.lit(_INLINE_WHITESPACE)) != ""
        return F.when(
            is_non_blank, struct_of(symbol=symbol, line_no=line_no, chars=chars)
        )

    lines = F.array_compact(F.transform(F.split("text", "\n"), encode_line))
    repeat_flags = F.array_compact(
        F.array(F.lit(False), F.when(F.col("rows") > 1, True))
    )
    return (
        docs.select(document_key().alias("key"), lines.alias("lines"))
        .groupBy("key")
        .agg(F.first("lines").alias("lines"), F.count("*").alias("rows"))
        .select("key", "lines", F.explode(repeat_flags).alias("is_repeat"))
        .orderBy(document_sort_key(F.col("key")), "is_repeat")
        .withColumn("seq", F.monotonically_increasing_id())
    )


def _find_first_occurrences(lcp_df: DataFrame, lengths: range) -> DataFrame:
    """Return each position where a run first occurs, with the minimum length of such a run.

    For length `n`, an interval starts at each rank whose LCP with the previous rank is below `n`.
    """
    interval_starts = {
        f"opened_{n}": F.when(F.col("common") < n, F.col("rank")) for n in lengths
    }
    intervals = (
        struct_of(length=F.lit(length), interval=F.coalesce(start_rank, name))
        for length, (name, start_rank) in zip(
            lengths, interval_starts.items(), strict=True
        )
    )
    return (
        with_running_aggregates(lcp_df, ["symbol"], ["rank"], latest=interval_starts)
        .select("seq", "pos", F.inline(F.array(*intervals)))
        .groupBy("length", "interval")
        .agg(F.min(F.struct("seq", "pos")).alias("earliest"))
        .groupBy("earliest.seq", "earliest.pos")
        .agg(F.min("length").alias("new_from"))
    )


def _find_duplicate_lines(
    suffixes_df: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    def get_duplicate_end_line(length: int) -> Column:
        run_window = Window.partitionBy("seq").orderBy("pos").rowsBetween(0, length - 1)
        is_duplicate = F.least("remaining", F.col("new_from") - 1) >= length
        is_long_enough = (
            F.lit(True)
            if length >= min_lines
            else F.sum("chars").over(run_window) >= min_chars
        )
        return F.when(is_duplicate & is_long_enough, F.max("line_no").over(run_window))

    # Runs of at least two lines are needed to cover the blank lines inside a duplicate.
    lengths = range(max(min_lines, 2), 0, -1)
    lcp_df = checkpoint(build_lcp_array(suffixes_df))
    first_suffixes_df = lcp_df.select("seq", "pos", "longest_repeat")
    deleted_lines = F.flatten(F.collect_list(F.sequence("line_no", "last_line_no")))
    # A suffix that is not the first of its rank is repeated in full.
    repeat_length = F.coalesce("longest_repeat", "remaining").cast("int")
    run_end = F.col("pos") + repeat_length
    position_window = Window.partitionBy("seq").orderBy("pos")
    is_maximal = run_end > F.lag(run_end, default=0).over(position_window)
    run = F.when(is_maximal, struct_of(line="line_no", length=repeat_length))
    return (
        suffixes_df.join(
            _find_first_occurrences(lcp_df, lengths).hint("shuffle_hash"),
            ["seq", "pos"],
            "left",
        )
        .join(first_suffixes_df.hint("shuffle_hash"), ["seq", "pos"], "left")
        .withColumns(
            {
                "last_line_no": F.coalesce(*map(get_duplicate_end_line, lengths)),
                "run": run,
            }
        )
        .groupBy("seq")
        .agg(
            F.sort_array(F.array_distinct(deleted_lines)).alias("deleted"),
            F.sort_array(F.collect_list("run")).alias("runs"),
        )
    )


def _delete_lines(text: str, deleted: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), deleted
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: F.get(lines, line_no)), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
