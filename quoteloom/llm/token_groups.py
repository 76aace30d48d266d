"""The token-group matrix: an inverted index from shingles to the document groups containing them.

Based on Li, Yu and Koudas, "LES3: learning-based exact set similarity search", 2021. A document's
overlap with the union of a group's shingles is an upper bound on its overlap with any member. The
matrix is sparse and grows with the corpus, so it stays distributed, partitioned by shingle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from quoteloom.llm.jaccard import Threshold
from quoteloom.llm.parcels import Post, make_partition_keys, choose_bucket_count
from quoteloom.llm.ragged import (
    deduplicate_segments,
    find_equal_key_runs,
    reduce_segments,
)
from quoteloom.llm.steps import materialize_and_release_shuffle, iter_text_chunks
from quoteloom.llm.words import Words, shingles
from quoteloom.operators.skew import salted_join

GROUP_SHINGLES = 1 << 19
GROUP_MEMBERS = 256

# One (shingle, document) pair. The group id is ``doc_id ^ to_group``, usually equal to ``doc_id``.
_CELL_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("to_group", "<i8"), ("shared", "?")]
)
_COUNT_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("count", "<i4")])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles of each text and the shingle count per text."""
    words = Words.of(texts)
    return deduplicate_segments(*shingles(words.hashes(), words.per_text(), width))


def group_by_minhash(sets_df: DataFrame) -> DataFrame:
    """Partition similar shingle sets into groups of approximately bounded size.

    Sets in a group have sizes within a factor of 1.5 and the same MinHash (``least``), which two
    sets share with probability equal to their Jaccard similarity. The grouping does not affect the
    join result; a good one only reduces the number of candidate groups. Adds ``group`` (id),
    ``members`` (count), and ``shortest`` and ``longest`` (minimum and maximum set size).
    """
    keyed_df = sets_df.withColumn("anchor", xxhash64("least", floor(log(1.5, "size"))))
    load = greatest(col("size") / GROUP_SHINGLES, lit(1 / GROUP_MEMBERS))
    split_counts_df = (
        keyed_df.groupBy("anchor")
        .agg(ceil(F.sum(load)).alias("parts"))
        .where("parts > 1")
    )
    split_id = pmod(xxhash64("doc_id"), coalesce("parts", lit(1)))
    assigned_df = salted_join(keyed_df, split_counts_df, "anchor", "left").withColumn(
        "part", split_id
    )
    group_window = Window.partitionBy("anchor", "part")
    return assigned_df.select(
        *sets_df.columns,
        F.min("doc_id").over(group_window).alias("group"),
        count("*").over(group_window).alias("members"),
        F.min("size").over(group_window).alias("shortest"),
        F.max("size").over(group_window).alias("longest"),
    )


def count_group_exclusive_shingles(
    texts: DataFrame, width: int, total: int
) -> DataFrame:
    """Count each document's shingles exclusive to its ``group`` as ``private``, omitting zeros.

    A single pass over the matrix bounds the document's overlap with all other groups.
    """

    def emit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            shingle_hashes, sizes = shingle_sets(chunk["text"], width)
            doc_records = np.zeros(len(sizes), _CELL_DTYPE)
            doc_records["doc_id"] = chunk["doc_id"].to_numpy()
            doc_records["to_group"] = doc_records["doc_id"] ^ chunk["group"].to_numpy()
            cells = np.repeat(doc_records, sizes)
            cells["key"] = shingle_hashes
            yield cells

    def count_exclusive(cells: np.ndarray) -> np.ndarray:
        doc_ids, counts = np.unique(
            cells["doc_id"][~cells["shared"]], return_counts=True
        )
        partials = np.zeros(len(doc_ids), _COUNT_DTYPE)
        partials["key"], partials["doc_id"], partials["count"] = (
            make_partition_keys(doc_ids),
            doc_ids,
            counts,
        )
        return partials

    def sum_counts(partials: np.ndarray) -> Iterator[list]:
        doc_ids, doc_indices = np.unique(partials["doc_id"], return_inverse=True)
        yield [doc_ids, np.bincount(doc_indices, partials["count"]).astype(np.int64)]

    num_buckets = choose_bucket_count(texts.sparkSession, total)
    shingle_shuffle = Post(_CELL_DTYPE, num_buckets, _deduplicate_shared_shingles)
    doc_shuffle = Post(_COUNT_DTYPE, num_buckets)
    partial_df = shingle_shuffle.forward(
        shingle_shuffle.send(texts, emit_cells), count_exclusive, doc_shuffle
    )
    return doc_shuffle.deliver(partial_df, sum_counts, "doc_id long, private long")


def find_candidate_groups(sets_df: DataFrame, threshold: Threshold) -> DataFrame:
    """For each set, find other groups (``opened``) where its similarity bound meets the threshold.

    A set's ``reach`` is the number of its shingles that are not exclusive to its group. Prefix
    filtering probes the matrix with only the rarest shingles, just enough that any similar set must
    contain one, and assumes the rest match. For each pair of groups, only the smaller probes the
    larger.
    """
    cells = sets_df.withColumn("token", explode("shingles")).drop("shingles")
    other_group = struct("members", "group", "shortest", "longest").alias("other")
    matrix_df = materialize_and_release_shuffle(
        cells.select("token", other_group).distinct(), "token-groups"
    )
    group_counts_df = (
        matrix_df.groupBy("token").agg(count("*").alias("groups")).where("groups > 1")
    )
    query_df = cells.select("token", "doc_id", "size", "reach", "members", "group")

    # Shingles found in only one group here are the rarest, and count as misses without a lookup.
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("groups"), "token")
    )
    ranked_df = salted_join(query_df, group_counts_df, "token").withColumn(
        "commoner", frequency_rank.cast("long")
    )
    num_unprobed = ceil(col("size") * threshold.shared / threshold.whole) - 1
    probes_df = materialize_and_release_shuffle(
        ranked_df.where(col("commoner") > num_unprobed).drop("groups", "commoner"),
        "probes",
    )

    size = col("size")
    other_min_size = col("other.shortest")
    hits_df = (
        salted_join(probes_df, matrix_df, "token")
        .where(struct("members", "group") < struct("other.members", "other.group"))
        .where(col("other.longest") > num_unprobed)
        .where(threshold.is_met(col("reach"), size, other_min_size))
        .groupBy("doc_id", "size", "other")
        .count()
    )
    is_candidate = threshold.is_met(col("count") + num_unprobed, size, other_min_size)
    return hits_df.where(is_candidate).select(
        "doc_id", col("other.group").alias("opened")
    )


def _deduplicate_shared_shingles(cells: np.ndarray) -> np.ndarray:
    """Keep one cell, flagged ``shared``, per shingle found in multiple groups to avoid hot keys."""
    starts, lengths = find_equal_key_runs(cells["key"])
    group_ids = cells["doc_id"] ^ cells["to_group"]
    is_cross_group = cells["shared"] | (
        group_ids != np.repeat(group_ids[starts], lengths)
    )
    shared_mask = np.repeat(
        reduce_segments(np.add, is_cross_group, lengths) > 0, lengths
    )
    cells["shared"] = shared_mask
    shared_mask[starts] = False
    return cells.compress(~shared_mask)
