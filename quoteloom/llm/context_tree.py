"""Score texts with a byte-level context-tree weighting model.

The method is from Willems, Shtarkov and Tjalkens, "The context-tree weighting method", 1995. Each
byte is decomposed into eight binary decisions. Each decision is identified by its bit prefix and
has a context tree over the preceding bytes. A node's weighted probability is the mean of its
Krichevsky-Trofimov (KT) estimate and the product over its children, which mixes all trees up to
the full depth.

A node is packed into an integer: the decision in the low byte and the context above it, with the
most recent byte lowest. The trees are stored as one node table per depth and grow with the corpus;
nothing is pruned or broadcast.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    getbit,
    greatest,
    lit,
    log,
    log1p,
    log2,
    sequence,
    when,
)

from quoteloom.llm.blocks import ItemizedCorpus
from quoteloom.llm.ragged import from_binaries, lengths_to_offsets, concat_ranges
from quoteloom.llm.steps import materialize_and_release_shuffle

DEPTH = 3
MAX_DEPTH = 6
# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text marker.
BOUNDARY = b"\xff"


def code_lengths(
    documents: DataFrame, learn_from: Column | None = None, depth: int = DEPTH
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``bits`` and ``bits_per_byte`` for each input row.

    The model is trained on rows where ``learn_from`` is true (all by default), with contexts of up
    to ``depth`` bytes. It is then frozen, so scores do not depend on document order. It scores the
    full text with ASCII letters lowercased, plus an end-of-text marker that counts as one byte.

    Null text is treated as empty, so only the marker is scored. Without training rows, every byte
    costs 8 bits. Rows with a null or duplicate id are trained on and scored normally; other columns
    are ignored.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth lies between 0 and {MAX_DEPTH}, not at {depth}.")
    corpus = ItemizedCorpus.of(
        documents, learn_from, partial(_extract_byte_ngrams, depth=depth), "long"
    )
    totals_df = corpus.add_up(
        compute_ngram_code_lengths(
            materialize_and_release_shuffle(corpus.counts(), "grams"), depth
        )
    )
    bits_per_byte = (col("bits") / col("items")).alias("bits_per_byte")
    return totals_df.select(
        "doc_id", col("items").alias("n_bytes"), "bits", bits_per_byte
    )


def compute_ngram_code_lengths(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in ``bits`` of each ``item`` from the ``count`` of all n-grams.

    An item packs the predicted byte into its low byte, with the context in the higher bytes.
    """
    decisions_df = ngrams_df.withColumn(
        "rest", explode(sequence(lit(0), lit(7)))
    ).select(
        "item",
        "count",
        F.expr("item & -256 | shiftright(item & 255 | 256, rest + 1)").alias("node"),
        getbit("item", "rest").alias("bit"),
    )
    leaves_df = decisions_df.groupBy("node").agg(
        F.sum(col("count") * (1 - col("bit"))).alias("zeros"),
        F.sum(col("count") * col("bit")).alias("ones"),
    )
    bit_prob = when(col("bit") == 1, col("one")).otherwise(col("zero"))
    predictions_df = decisions_df.join(
        _mix_ancestor_predictions(_compute_node_log_probs(leaves_df, depth)), "node"
    )
    return predictions_df.groupBy("item").agg(F.sum(-log2(bit_prob)).alias("bits"))


def _compute_node_log_probs(leaves_df: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes by depth, roots first, with KT (``own``) and ``split`` log probabilities."""
    kt_log_prob = _log_kt_estimate(col("zeros"), col("ones"))
    levels = [
        materialize_and_release_shuffle(
            leaves_df.withColumns({"own": kt_log_prob, "split": lit(-math.inf)}),
            "nodes",
        )
    ]
    log_prob_diff = F.abs(col("own") - col("split"))
    weighted_log_prob = col("own")
    for level in range(depth, 0, -1):
        by_parent = levels[0].groupBy(_parent_context(level).alias("node"))
        sum_exprs = {
            "zeros": F.sum("zeros"),
            "ones": F.sum("ones"),
            "split": F.sum(weighted_log_prob),
        }
        nodes_df = by_parent.agg(
            *(expr.alias(name) for name, expr in sum_exprs.items())
        )
        levels.insert(
            0,
            materialize_and_release_shuffle(
                nodes_df.withColumn("own", kt_log_prob), "nodes"
            ),
        )
        weighted_log_prob = (
            greatest("own", "split") + log1p(exp(-log_prob_diff)) - math.log(2)
        )
    return levels


def _mix_ancestor_predictions(levels: list[DataFrame]) -> DataFrame:
    """Return each leaf's ``zero`` and ``one`` probabilities, mixed over all its ancestors.

    A node's estimate is weighted by the posterior probability that the context ends there. The
    remaining mass (``left``) passes to its children. A node has at most 256 children, so these
    joins have no hot keys.
    """
    mixture_df = None
    for level, nodes_df in enumerate(levels):
        if mixture_df is None:
            nodes_df = nodes_df.withColumns(
                {"zero": lit(0.0), "one": lit(0.0), "left": lit(1.0)}
            )
        else:
            parents_df = mixture_df.withColumnRenamed("node", "parent")
            nodes_df = nodes_df.withColumn("parent", _parent_context(level)).join(
                parents_df, "parent"
            )
        stop_prob = col("left") / (1 + exp(col("split") - col("own")))
        weight_per_count = stop_prob / (col("zeros") + col("ones") + 1)
        mixture_df = nodes_df.select(
            "node",
            (col("zero") + weight_per_count * (col("zeros") + 0.5)).alias("zero"),
            (col("one") + weight_per_count * (col("ones") + 0.5)).alias("one"),
            (col("left") / (1 + exp(col("own") - col("split")))).alias("left"),
        )
    return mixture_df


def _parent_context(level: int) -> Column:
    """Return the parent of a node at depth ``level`` by masking out its oldest context byte."""
    return col("node").bitwiseAND((1 << 8 * level) - 1)


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series at ``x + 8``, accurate to ten digits."""
    y = x + 8
    series = (1 / 12 - (1 / 360 - 1 / (1260 * y * y)) / (y * y)) / y
    shifted = (y - 0.5) * log(y) - y + math.log(2 * math.pi) / 2 + series
    return shifted - log(math.prod((x + step for step in range(1, 8)), start=x))


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Extract one n-gram per byte and end-of-text marker, with ``depth`` bytes of context."""
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    delimited = pc.binary_join_element_wise(BOUNDARY * depth, lowercased, BOUNDARY, b"")
    data, sizes = from_binaries(delimited)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    ngrams = np.ndarray(len(data), ">i8", padded, offset=1, strides=(1,)) & (
        256 ** (depth + 1) - 1
    )
    padding_indices = concat_ranges(
        lengths_to_offsets(sizes)[:-1], np.full(len(sizes), depth)
    )
    return pa.array(np.delete(ngrams, padding_indices)), sizes - depth
