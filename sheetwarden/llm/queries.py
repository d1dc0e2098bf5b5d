"""Queries that run each corpus operator on a full table, as functions of `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.llm.backoff import score_documents
from sheetwarden.llm.bpe import BytePairCodec
from sheetwarden.llm.filter_audit import (
    audit_filter_orders,
    compute_text_metrics,
    build_failure_postings,
)
from sheetwarden.llm.frames import text_of
from sheetwarden.llm.language import fit_languages, identify_language
from sheetwarden.llm.lexical_search import Bm25, index_documents, search_index
from sheetwarden.llm.lines import remove_repeated_lines
from sheetwarden.llm.mixing import Mixture, plan_mix
from sheetwarden.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from sheetwarden.llm.packing import pack_pieces
from sheetwarden.llm.passages import remove_repeated_passages
from sheetwarden.llm.pivot_search import build_index, quantize, search
from sheetwarden.llm.quality import fit_labels, score_quality
from sheetwarden.llm.tokens import tokenize_and_chunk
from sheetwarden.operators.skew import lookup_join

MIXTURE = Mixture(weights=(5, 2, 1), share=1.5, max_epochs=2)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
), kinds AS (
    SELECT part, failed, count(*) AS docs,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
    FROM failures GROUP BY part, failed
), orders AS (
    WITH RECURSIVE begun(filter_order) AS (
        SELECT '' UNION ALL
        SELECT filter_order || letter FROM begun JOIN unnest(['A', 'B', 'C', 'D', 'E']) u(letter)
        ON NOT contains(filter_order, letter))
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM begun WHERE length(filter_order) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter,
           list_min([6] || [instr(filter_order, x) FOR x IN split(failed, '') IF x <> '']) AS gone
    FROM kinds, orders
), steps AS (
    SELECT part, filter_order, step, letter,
           sum(if(gone > step, docs, 0))::BIGINT AS kept,
           sum(if(gone = step, docs, 0))::BIGINT AS removed,
           sum(if(gone < step AND contains(failed, letter), docs, 0))::BIGINT AS redundant,
           sum(if(failed = letter, docs, 0))::BIGINT AS unique_fails,
           sum(if(gone = step, good, 0))::BIGINT AS good_lost,
           sum(if(gone = step, toxic, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM steps
"""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_doc, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, row_number() OVER (), item_id, text
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), counts AS MATERIALIZED (
    SELECT is_doc, row_no, id, term, count(*) AS tf
    FROM (SELECT is_doc, row_no, id, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT row_no, id, term, tf,
           count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY row_no) AS size,
           count(DISTINCT row_no) OVER () AS docs,
           sum(tf) OVER () AS total
    FROM counts WHERE is_doc
), scores AS (
    SELECT q.row_no AS query_no, q.id AS item_id, p.id AS doc_id,
           sum(floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * p.tf // (1000 * p.tf + 8 * (10 + 90 * size * docs // total)))
           )::BIGINT AS score
    FROM counts q JOIN postings p USING (term)
    WHERE NOT q.is_doc
    GROUP BY q.row_no, q.id, p.row_no, p.id
)
SELECT item_id, row_number() OVER (PARTITION BY query_no ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    return identify_language(docs, fit_languages(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.margin",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, quantized to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return search(build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0), k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a hash of the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=200
    )
    n_bytes = F.octet_length(text_of()).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("passages.kept")).alias("n_removed"),
        F.size("passages.spans").cast("bigint").alias("n_spans"),
        F.sha2("passages.kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_labels(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model, pass_mark=0.3, carry=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "quality.score",
        F.col("quality.passed").cast("int").alias("predicted"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word trigram backoff model built from all other documents."""
    scored = score_documents(read_table(spark, data_dir, "documents"), order=3)
    count_names = ("n_unknown", "n_unigrams", "n_bigrams", "n_trigrams")
    match_counts = {
        name: F.col("matched")[order] for order, name in enumerate(count_names)
    }
    return scored.withColumns(match_counts).drop("matched")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share 80% of their 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, SimilarityConfig(shingle_words=4, percent=80))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the default data mixture."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, MIXTURE, carry=["doc_id", "source"]).select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        "mix.copies",
        "source",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's maximal repeated line runs and its text with later copies removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select(
        "doc_id",
        "text",
        F.size("lines.deleted").alias("n_lines_removed"),
        "lines.longest_repeat",
        F.col("lines.runs").alias("maximal_runs"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    tokens = BytePairCodec(spark, RANKS_FILE).round_trip("text").alias("tokens")
    docs = read_table(spark, data_dir, "documents").select("doc_id", tokens)
    ids_csv = F.array_join(F.col("tokens.ids").cast("array<string>"), ",")
    return docs.select(
        "doc_id",
        F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per language, the documents removed at each step of all 120 orderings of five filters.

    The filters reject texts that are short (A), are repetitive (B), have too many uppercase letters
    (C), contain symbols (D) or are duplicates (E). Removals are also counted separately for
    documents labelled good and documents labelled toxic.
    """
    docs = compute_text_metrics(
        read_table(spark, data_dir, "documents"), carry=["doc_id", "lang"]
    )
    metrics = F.col("measures")
    filters = {
        "A": metrics["words"] < 100,
        "B": 100 * metrics["distinct_words"] < 80 * metrics["words"],
        "C": 100 * metrics["capitals"] > 10 * metrics["chars"],
        "D": metrics["symbols"] > 0,
        "E": metrics["is_copy"],
    }
    label_conditions = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels_by_doc = (
        read_table(spark, data_dir, "labels").dropna(subset="doc_id").groupBy("doc_id")
    )
    labels = labels_by_doc.agg(
        *(
            F.bool_or(condition).alias(name)
            for name, condition in label_conditions.items()
        )
    )
    label_cols = {name: F.col(name) for name in label_conditions}
    return audit_filter_orders(
        build_failure_postings(
            lookup_join(docs, labels, ["doc_id"]), filters, "lang", label_cols
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, chunking longer ones, and return the positions."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        docs, WORD_TOKENIZER, SEQUENCE_LENGTH, end_id=0, by_word=True
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    bm25 = Bm25(k1_tenths=8, b_percent=90)
    index = index_documents(read_table(spark, data_dir, "documents"), bm25)
    return search_index(
        index, read_table(spark, data_dir, "benchmark"), k=10, query_id="item_id"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `of` equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
