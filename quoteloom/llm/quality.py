"""Score document quality with boosted trees trained on text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quoteloom.llm.boosting import BoostingParams, Forest, fit_forest
from quoteloom.llm.ragged import (
    deduplicate_segments,
    find_equal_key_runs,
    from_binaries,
    from_lists,
    lengths_to_segment_ids,
    reduce_segments,
    sort_segments,
    to_lists,
)
from quoteloom.llm.steps import (
    document_id,
    map_batches,
    map_texts,
    materialize_and_release_shuffle,
    text_or_empty,
)
from quoteloom.llm.words import Words, shingles

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.7

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "separators": b"|/\\-_=",
    "brackets_and_quotes": b"()[]{}<>\"'`",
    "symbols": b"#$%&*+@^~",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *BYTE_CLASSES,
    "bytes",
    "byte_entropy",
    "words",
    "mean_word_length",
    "longest_word",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "distinct_trigrams",
    "lines",
    "words_per_line",
    "distinct_lines",
)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and an array of `STATISTICS` over the full text for each input row.

    A null text is treated as empty, and all statistics of an empty text are 0.
    """

    def extract_features(batch: pa.RecordBatch) -> list:
        stats_by_name = _compute_byte_statistics(
            batch["text"]
        ) | _compute_word_statistics(batch["text"])
        features = np.column_stack([stats_by_name[name] for name in STATISTICS]).astype(
            np.float32
        )
        return [
            batch["doc_id"],
            to_lists(features.ravel(), np.full(len(features), len(STATISTICS))),
        ]

    texts = documents.select(document_id(), text_or_empty())
    return map_texts(texts, extract_features, "doc_id long, statistics array<float>")


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_training_rows`` rows are collected, sampled by a hash of their id so the model
    does not depend on partitioning. Other labels are ignored, and conflicting labels resolve to 0.
    """
    labels_by_doc = labels.where(col("quality").isin(0, 1)).groupBy(document_id())
    labelled = statistics.join(
        labels_by_doc.agg(F.min("quality").alias("quality")), "doc_id"
    )
    # Pre-filter by hash so that each task does not send a full-size sample to the final sort.
    sample_fraction = 2 * max_training_rows / max(labelled.count(), 1)
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    sample = (
        labelled.where(sample_key < sample_fraction)
        .orderBy(sample_key, "statistics")
        .limit(max_training_rows)
    )
    table = sample.toArrow()
    features = _to_feature_matrix(table["statistics"].combine_chunks())
    return fit_forest(
        features, table["quality"].to_numpy().astype(np.float64), boosting_params
    )


def apply_quality_model(statistics: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability that a document is high quality."""

    def score_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            model.probabilities(_to_feature_matrix(batch["statistics"])),
        ]

    return map_batches(statistics, score_batch, "doc_id long, score double")


def score_quality(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Fit a model on the labelled documents and return ``doc_id`` and ``score`` for every row.

    Scores depend only on the text, which is read once. Null and empty texts get the same score,
    and rows with a null or duplicate id are scored normally. Without labels, every score is 0.5.
    """
    statistics = materialize_and_release_shuffle(
        compute_document_statistics(documents), "statistics"
    )
    return apply_quality_model(
        statistics, fit_quality_model(statistics, labels, max_training_rows)
    )


def drop_low_quality_documents(
    documents: DataFrame,
    labels: DataFrame,
    min_score: float = MIN_SCORE,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Drop rows whose id has a score below ``min_score``, leaving the schema unchanged.

    The model is fitted on at most ``max_training_rows`` labelled documents and applied to all
    documents. Rows with a null id are kept. Without labels, the input is returned unchanged.
    """
    statistics = materialize_and_release_shuffle(
        compute_document_statistics(documents), "statistics"
    )
    model = fit_quality_model(statistics, labels, max_training_rows)
    if not len(model.leaves):
        return documents
    rejected = apply_quality_model(statistics, model).where(col("score") < min_score)
    return documents.join(
        rejected, documents["doc_id"] == rejected["doc_id"], "left_anti"
    )


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, sizes = from_binaries(texts)
    bin_ids = np.repeat(256 * np.arange(len(sizes)), sizes) + data
    frequencies = _safe_ratio(
        np.bincount(bin_ids, minlength=256 * len(sizes)).reshape(-1, 256),
        sizes[:, None],
    )
    entropy = -(frequencies * np.log2(np.where(frequencies > 0, frequencies, 1))).sum(
        axis=1
    )
    class_fractions = {
        name: frequencies[:, list(class_bytes)].sum(axis=1)
        for name, class_bytes in BYTE_CLASSES.items()
    }
    return class_fractions | {"bytes": sizes, "byte_entropy": entropy}


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    hashes = words.hashes()
    word_counts = words.per_text()
    text_ids = lengths_to_segment_ids(word_counts)
    run_starts, term_frequencies = find_equal_key_runs(
        text_ids, sort_segments(hashes, word_counts)
    )
    distinct_counts = np.bincount(text_ids[run_starts], minlength=len(word_counts))
    run_counts = np.bincount(
        text_ids[find_equal_key_runs(text_ids, hashes)[0]], minlength=len(word_counts)
    )
    trigrams, trigram_counts = shingles(hashes, word_counts, 3)
    words_per_line, lines_per_text = words.per_line()
    nonblank_lines = reduce_segments(np.add, words_per_line > 0, lines_per_text)
    line_hashes = reduce_segments(np.add, hashes, words_per_line[words_per_line > 0])
    return {
        "words": word_counts,
        "mean_word_length": _safe_ratio(
            reduce_segments(np.add, words.lengths, word_counts), word_counts
        ),
        "longest_word": reduce_segments(np.maximum, words.lengths, word_counts),
        "distinct_words": _safe_ratio(distinct_counts, word_counts),
        "commonest_word": _safe_ratio(
            reduce_segments(np.maximum, term_frequencies, distinct_counts), word_counts
        ),
        "stuttered_words": _safe_ratio(word_counts - run_counts, word_counts),
        "distinct_trigrams": _safe_ratio(
            deduplicate_segments(trigrams, trigram_counts)[1], trigram_counts
        ),
        "lines": nonblank_lines,
        "words_per_line": _safe_ratio(word_counts, nonblank_lines),
        "distinct_lines": _safe_ratio(
            deduplicate_segments(line_hashes, nonblank_lines)[1], nonblank_lines
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return from_lists(statistics)[0].reshape(-1, len(STATISTICS))
