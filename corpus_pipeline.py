"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages but the last preserve the input columns, including extra columns of any name. Empty input
produces empty output. Each text is processed by a single task, which needs up to 50 times the
text's size in memory. See the operator docstrings for details on nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.llm.bpe import BytePairCodec
from sheetwarden.llm.frames import unique_column_name
from sheetwarden.llm.language import fit_languages, filter_identified
from sheetwarden.llm.lines import remove_repeated_lines
from sheetwarden.llm.mixing import mix_sources
from sheetwarden.llm.near_duplicates import drop_near_duplicates
from sheetwarden.llm.queries import MIXTURE, RANKS_FILE, read_table
from sheetwarden.sources.workspace import create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match no language labelled in `lang`.

    A null `lang` only excludes a row from training. Retained rows are unchanged, and duplicates
    are preserved.
    """
    return filter_identified(docs, fit_languages(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences and drop documents left blank as a result.

    `n_chars` is recomputed for edited documents. Null and blank texts are not edited and are kept.
    """
    report_col = unique_column_name(docs, "lines")
    is_edited = F.size(F.col(report_col)["deleted"]) > 0
    n_chars = F.when(is_edited, F.char_length("text")).otherwise(F.col("n_chars"))
    deduplicated = remove_repeated_lines(docs, output=report_col).where(
        ~is_edited | F.col("text").rlike(r"\S")
    )
    return deduplicated.withColumn("n_chars", n_chars).drop(report_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents are linked when they share 80% of their five-word shingles. Null and blank texts
    match nothing and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the standard mixture, emitting each up to twice with its original id.

    A null `source` counts as its own source, a null text has zero words, and duplicate rows are
    sampled separately.
    """
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, `token_ids`, `n_tokens` and `round_trip` for each row.

    `round_trip` is true if the tokens decode to the original text. A null or empty text has no
    tokens.
    """
    tokens = BytePairCodec(spark, RANKS_FILE).round_trip("text")
    return docs.select(
        "doc_id",
        "lang",
        "source",
        tokens["ids"].alias("token_ids"),
        F.size(tokens["ids"]).cast("bigint").alias("n_tokens"),
        (tokens["decoded"] == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(output_dir, compression="zstd")
        docs = spark.read.schema(result.schema).parquet(output_dir)
    return docs
