"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a SparkSession, the output of the previous stage, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, size, when

from quoteloom.llm.bpe import decode_documents, encode_documents
from quoteloom.llm.decontamination import drop_contaminated
from quoteloom.llm.line_dedup import remove_duplicate_lines
from quoteloom.llm.ngram_join import drop_near_duplicates
from quoteloom.llm.quality import drop_low_quality_documents
from quoteloom.llm.steps import (
    read_corpus_table,
    materialize_and_release_shuffle,
    make_unique_column_name,
)
from quoteloom.llm.vocabulary import Vocabulary


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table.

    Null text is treated as empty. Rows without an id are kept. If there are no labels, all rows
    are kept.
    """
    return drop_low_quality_documents(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for modified text. Documents that were already null or blank are kept.
    """
    removed_lines_col = make_unique_column_name(docs, "removed_lines")
    has_removed_lines = size(removed_lines_col) > 0
    deduplicated = remove_duplicate_lines(docs, listed_as=removed_lines_col)
    result = deduplicated.where(~has_removed_lines | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn(
            "n_chars", when(has_removed_lines, length).otherwise(col("n_chars"))
        )
    return result.drop(removed_lines_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group.

    Rows with no id or no words are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows without an id are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed 32-bit token ids and add a SHA-256 of the decoded text.

    The hash matches that of the original text. Null text is treated as empty.
    """
    vocabulary = Vocabulary.load()
    decoded = decode_documents(
        encode_documents(docs, vocabulary, packed=True), vocabulary
    )
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_release_shuffle(stage(spark, docs, sf_dir), name)
    return docs
