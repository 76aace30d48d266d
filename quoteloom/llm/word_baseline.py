"""A smoothed unigram score, reported as the baseline for a language model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from quoteloom.llm.blocks import ItemizedCorpus
from quoteloom.llm.ragged import to_binaries
from quoteloom.llm.steps import materialize_and_release_shuffle
from quoteloom.llm.words import Words, is_space

SMOOTHING = 0.1


def word_baseline(documents: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per row.

    A text's tokens are its words plus an end-of-text token. The score is the sum of
    ``log10((c + 0.1) / (N + 0.1 (V + 1)))``, where ``c`` is a token's training count, ``N`` is the
    number of training tokens and ``V`` is the vocabulary size. A token is known if ``c > 0``. Nulls
    and duplicate rows are handled as in `code_lengths`.
    """
    corpus = ItemizedCorpus.of(documents, learn_from, _extract_tokens, "binary")
    counts_df = materialize_and_release_shuffle(corpus.counts(), "word-counts")
    is_known = col("count") > 0
    total_tokens, vocab_size = counts_df.agg(
        zeroifnull(F.sum("count")), count_if(is_known)
    ).first()
    probability = (col("count") + SMOOTHING) / (
        total_tokens + SMOOTHING * (vocab_size + 1)
    )
    scores_df = counts_df.withColumns(
        {"n_known": is_known.cast("long"), "base_score": log10(probability)}
    )
    return corpus.add_up(scores_df.drop("count")).select(
        "doc_id",
        col("items").alias("n_tokens"),
        "n_known",
        lit(total_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _extract_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each text's words plus an empty end-of-text token, and the token count per text."""
    words = Words.of(texts)
    counts = words.per_text()
    lengths = np.insert(words.lengths, np.cumsum(counts), 0)
    return to_binaries(words.data[~is_space(words.data)], lengths), counts + 1
