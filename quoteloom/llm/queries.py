"""Queries that run the corpus operators on a data directory with production parameters."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from quoteloom.llm.bpe import decode_documents, encode_documents
from quoteloom.llm.context_tree import code_lengths
from quoteloom.llm.decontamination import find_leaks
from quoteloom.llm.graph_search import search_graph
from quoteloom.llm.line_dedup import remove_duplicate_lines
from quoteloom.llm.neighbour_graph import build_graph
from quoteloom.llm.ngram_join import jaccard_join
from quoteloom.llm.quality import MIN_SCORE, score_quality
from quoteloom.llm.secret_scan import SECRET_PATTERNS, find_secrets
from quoteloom.llm.sharding import assign_shards
from quoteloom.llm.steps import read_corpus_table, text_or_empty
from quoteloom.llm.vocabulary import Vocabulary
from quoteloom.llm.word_baseline import word_baseline

NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones and list the removed lines for each document."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_lines(documents).withColumn(
        "n_removed", size("removed_lines")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's context-tree weighting log10 probability and word-count baseline.

    Both models are trained on 90% of the documents; the rest are held out.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _fold_id(10) == 0
    baseline = word_baseline(documents, ~is_held_out)
    return baseline.join(code_lengths(documents, ~is_held_out), "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        *baseline.drop("doc_id").columns,
        (-math.log10(2) * col("bits")).alias("score"),
        "bits_per_byte",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash known-pattern matches."""
    secrets_df = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return secrets_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and degree at Jaccard >= 0.9 on three-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), width=3, similarity=0.9
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the five nearest among all others."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_graph(
        build_graph(embeddings), embeddings.where(col("vec_id") % 50 == 0), k=5
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and token coverage."""
    documents = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.sum("covered").alias("covered"),
        F.sum("changed").alias("changed"),
    )
    return (
        documents.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("covered").isNotNull().alias("contaminated"),
            zeroifnull("covered").alias("tokens_covered"),
            zeroifnull("changed").alias("slots_changed"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, holding out a quarter of the labels."""
    is_held_out = _fold_id(4) == 2
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    scores = score_quality(read_corpus_table(spark, data_dir, "documents"), labels)
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load(rank_file)
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(documents, vocabulary, packed=True)
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, record size and checksum.

    The ``law`` column is ``rows``, meaning shard row counts differ by at most one. Overflow depends
    on other rows, so an id alone cannot determine its shard after growth; ``grown_shard`` is null.
    """
    text_bytes = text_or_empty().cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(records, num_shards).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
