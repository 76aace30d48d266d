"""An exact Jaccard self-join of documents on their word shingles, using a token-group matrix.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Partition the distinct sets into groups of similar sets.
3. Use the matrix to bound each set's overlap with the other groups.
4. Compare each set with the members of its own group and of every candidate group.

Each group emits link counts and just enough links to span its matches, rather than all pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from quoteloom.llm.jaccard import Threshold
from quoteloom.llm.ragged import (
    from_lists,
    lengths_to_segment_ids,
    reduce_segments,
    fingerprint_sets,
    to_lists,
)
from quoteloom.llm.steps import (
    document_id,
    hint_shuffle_hash,
    map_partitions,
    map_texts,
    materialize_and_release_shuffle,
    text_or_empty,
)
from quoteloom.llm.token_groups import (
    group_by_minhash,
    count_group_exclusive_shingles,
    find_candidate_groups,
    shingle_sets,
)
from quoteloom.operators.components import connected_components
from quoteloom.operators.skew import salted_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
LANE_VISITORS = 256

_DOCUMENT_KEY = ["doc_id", "version"]
_SALTED_GROUP_KEY = ["opened", "lane"]


def jaccard_join(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``n_links``.

    Each document is treated as a set of ``width``-word shingles; a shorter document forms a single
    shingle. Two documents are linked if their Jaccard similarity is at least ``similarity``.
    ``n_links`` counts the other documents linked to a document, including exact duplicates, and
    ``component_id`` is the smallest id in its connected component.

    A null text, or one without words, has no shingles and no links. Rows with a null id are
    dropped. Rows that share an id are deduplicated, keeping the text with the largest hash. Other
    columns are ignored.
    """
    if width < 1:
        raise ValueError(f"A shingle has at least one word, not {width}.")
    threshold = Threshold.of(similarity)
    texts = documents.select(document_id(), text_or_empty()).where(
        col("doc_id").isNotNull()
    )
    texts = texts.withColumn("version", xxhash64("text"))
    profiles = materialize_and_release_shuffle(
        _build_document_profiles(texts, width), "profiles"
    )
    members = materialize_and_release_shuffle(
        group_by_minhash(_deduplicate_sets(profiles)), "members"
    )
    candidate_sets = materialize_and_release_shuffle(
        _build_candidate_sets(texts, members, width, threshold), "shingle-sets"
    )
    links = materialize_and_release_shuffle(
        _link_similar_sets(candidate_sets, threshold), "links"
    )

    components = connected_components(links.select("doc_id", "linked").toDF("a", "b"))
    counts_and_roots = links.drop("linked").unionByName(
        components.withColumnRenamed("node", "doc_id"), allowMissingColumns=True
    )
    link_stats = counts_and_roots.groupBy("doc_id").agg(
        F.min("root").alias("root"), F.sum("links").alias("n")
    )
    set_stats = members.join(link_stats, "doc_id", "left").select(
        "fingerprint",
        coalesce("root", "doc_id").alias("root"),
        (col("copies") - 1 + zeroifnull("n")).alias("links"),
    )
    return salted_join(profiles, set_stats, "fingerprint", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
        zeroifnull("links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep only the document with the smallest id in each `jaccard_join` component.

    Rows with a null id or without words are kept, and columns are unchanged.
    """
    duplicates = jaccard_join(documents, width, similarity).where(
        "component_id != doc_id"
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _build_document_profiles(texts: DataFrame, width: int) -> DataFrame:
    def compute_profiles(batch: pa.RecordBatch) -> list:
        tokens, sizes = shingle_sets(batch["text"], width)
        min_hashes = reduce_segments(np.minimum, tokens, sizes).view(np.int64)
        return [
            batch["doc_id"],
            batch["version"],
            sizes,
            min_hashes,
            fingerprint_sets(tokens, sizes),
        ]

    schema = "doc_id long, version long, size long, least long, fingerprint binary"
    max_version_profile = F.max(
        struct("version", "size", "least", "fingerprint")
    ).alias("chosen")
    profiles = (
        map_texts(texts, compute_profiles, schema)
        .groupBy("doc_id")
        .agg(max_version_profile)
    )
    return profiles.select("doc_id", "chosen.*")


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    by_fingerprint = profiles.where(col("size") > 0).groupBy(
        "fingerprint", "size", "least"
    )
    return by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"),
        min_by("version", "doc_id").alias("version"),
        count("*").alias("copies"),
    )


def _build_candidate_sets(
    texts: DataFrame, members: DataFrame, width: int, threshold: Threshold
) -> DataFrame:
    """Build shingle sets for members that share a group or may match outside it (``roaming``)."""

    def join_text(df: DataFrame) -> DataFrame:
        # Use a sort-merge join: this side grows with the corpus, and dropDuplicates reuses the sort.
        joined = texts.join(df.hint("merge"), _DOCUMENT_KEY).dropDuplicates(
            _DOCUMENT_KEY
        )
        return joined.select(*df.drop("version").columns, "text")

    def compute_shingles(batch: pa.RecordBatch) -> list:
        tokens, sizes = shingle_sets(batch["text"], width)
        return [
            *batch.drop_columns("text").columns,
            to_lists(tokens.view(np.int64), sizes),
        ]

    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    exclusive_counts = count_group_exclusive_shingles(
        join_text(members.select(*_DOCUMENT_KEY, "group")), width, total_shingles
    )
    max_overlap = col("size") - zeroifnull("private")
    with_bounds = members.join(exclusive_counts, "doc_id", "left").select(
        *members.drop("fingerprint", "least").columns,
        max_overlap.alias("reach"),
        threshold.is_met(max_overlap, col("size"), max_overlap).alias("roaming"),
    )
    candidates = materialize_and_release_shuffle(
        with_bounds.where(col("roaming") | (col("members") > 1)), "wanted"
    )
    base_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in candidates.drop("version").dtypes
    )
    return map_texts(
        join_text(candidates), compute_shingles, f"{base_schema}, shingles array<long>"
    )


class _ShingleSet(NamedTuple):
    opened: int
    lane: int
    visiting: bool
    doc_id: int
    copies: int
    shingles: np.ndarray


class _GroupBitMatrix:
    """A bit matrix with one row per group member and one bit per distinct shingle in the group."""

    def __init__(self, members: list[_ShingleSet], threshold: Threshold):
        self.threshold = threshold
        self.doc_ids = np.array([member.doc_id for member in members])
        self.copies = np.array([member.copies for member in members])
        self.sizes = np.array([len(member.shingles) for member in members])
        tokens = np.concatenate([member.shingles for member in members])
        self.union, columns = np.unique(tokens, return_inverse=True)
        self.rows = np.zeros((len(members), len(self.union) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self.rows,
            (lengths_to_segment_ids(self.sizes), columns >> 6),
            _bit_mask(columns),
        )
        self.roots = self.doc_ids.copy()
        self.links = np.zeros(len(members), np.int64)

    def link(self, query: _ShingleSet, limit: int) -> Iterator[tuple[int, int, int]]:
        """Compare ``query`` with the first ``limit`` members; yield a link per matched component."""
        columns = np.minimum(
            np.searchsorted(self.union, query.shingles), len(self.union) - 1
        )
        columns = columns[self.union[columns] == query.shingles]
        query_size = len(query.shingles)
        member_sizes = self.sizes[:limit]
        candidates = np.flatnonzero(
            self.threshold.is_met(
                np.minimum(len(columns), member_sizes), query_size, member_sizes
            )
        )
        if not len(candidates):
            return
        query_bits = np.zeros(self.rows.shape[1], np.uint64)
        np.bitwise_or.at(query_bits, columns >> 6, _bit_mask(columns))
        overlaps = np.bitwise_count(self.rows[candidates] & query_bits).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            self.threshold.is_met(overlaps, query_size, member_sizes[candidates])
        ]
        self.links[matches] += query.copies
        roots = self.roots[matches]
        copies = self.copies[matches]
        for root in set(roots.tolist()):
            self.roots[self.roots == root] = roots.min()
            yield query.doc_id, root, int(copies[roots == root].sum())

    def linked_members(self) -> Iterable[tuple[int, int, int]]:
        """Return the id, current component root and link count of each member a query matched."""
        has_links = self.links > 0
        return zip(
            *(
                column[has_links].tolist()
                for column in (self.doc_ids, self.roots, self.links)
            )
        )


def _link_similar_sets(candidate_sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return rows of ``doc_id``, a ``linked`` id in the same component, and a partial link count.

    Sets that probe a group from outside are salted into buckets of bounded size (``lane``), each of
    which builds the group's bit matrix once. The group's members are replicated to every bucket, so
    only the first bucket compares them with each other.
    """

    def iter_links(rows: Iterator[_ShingleSet]) -> Iterator[tuple[int, int, int]]:
        for (_, salt), bucket_rows in groupby(rows, lambda row: (row.opened, row.lane)):
            by_role = groupby(bucket_rows, lambda row: row.visiting)
            members = list(next(by_role)[1])
            group = _GroupBitMatrix(members, threshold)
            if salt == 0:
                for index, member in enumerate(members[1:], 1):
                    yield from group.link(member, index)
            for _, probes in by_role:
                for probe in probes:
                    yield from group.link(probe, len(members))
            yield from group.linked_members()

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        return (
            zip(*chunk)
            for chunk in batched(iter_links(_iter_shingle_sets(batches)), 50_000)
        )

    candidate_groups = materialize_and_release_shuffle(
        find_candidate_groups(candidate_sets.where("roaming"), threshold), "visits"
    )
    required_buckets = ceil(count("*") / LANE_VISITORS).alias("lanes")
    skewed_groups = (
        candidate_groups.groupBy("opened").agg(required_buckets).where("lanes > 1")
    )
    num_buckets = coalesce("lanes", lit(1))
    salted_probes = salted_join(
        candidate_groups, skewed_groups, "opened", "left"
    ).select("doc_id", "opened", pmod(xxhash64("doc_id"), num_buckets).alias("lane"))
    memberships = candidate_sets.select("doc_id", col("group").alias("opened")).join(
        skewed_groups, "opened", "left"
    )
    replicated_members = memberships.select(
        "doc_id", "opened", explode(sequence(lit(0), num_buckets - 1))
    )
    salted_sets = candidate_sets.join(
        hint_shuffle_hash(salted_probes.union(replicated_members)), "doc_id"
    )
    salted_sets = salted_sets.withColumn(
        "visiting", col("opened") != col("group")
    ).select(*_ShingleSet._fields)
    sorted_sets = salted_sets.repartition(*_SALTED_GROUP_KEY).sortWithinPartitions(
        *_SALTED_GROUP_KEY, "visiting", "doc_id"
    )
    return map_partitions(
        sorted_sets, link_partition, "doc_id long, linked long, links long"
    )


def _iter_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[_ShingleSet]:
    for batch in batches:
        tokens, sizes = from_lists(batch["shingles"])
        scalars = (
            column.to_pylist() for column in batch.drop_columns("shingles").columns
        )
        yield from map(_ShingleSet, *scalars, np.split(tokens, np.cumsum(sizes)[:-1]))


def _bit_mask(columns: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (columns & 63).astype(np.uint64)
