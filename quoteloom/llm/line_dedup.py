"""Remove every line that is similar to an earlier line anywhere in the corpus.

Each line is treated as a set of words. Lines are ordered by ``doc_id``, then by line number.
The similarity join is exact and runs in four steps:

1. Count word frequencies, to order each line's tokens from rarest to most common.
2. Index the prefix of every line, and keep the *candidates*: lines in a pair that passes the
   prefix, length and positional filters. Only candidates are shuffled with their full token sets.
3. Among candidates with identical sets, mark all but the first as duplicates.
4. Search the distinct sets for an earlier match, and verify its Jaccard similarity. One match is
   sufficient, so each line is first compared with only its most promising candidates. Unresolved
   lines are retried with a growing search budget until their candidates are exhausted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    sort_array,
    struct,
)

from quoteloom.llm.jaccard import Threshold
from quoteloom.llm.parcels import Post, make_partition_keys, choose_bucket_count
from quoteloom.llm.prefix_filter import (
    PREFIX_ENTRY_DTYPE,
    PrefixIndex,
    quantise_counts,
    build_prefix_entries,
    extract_prefixes,
    build_frequency_ordered_sets,
)
from quoteloom.llm.ragged import (
    deduplicate_segments,
    find_equal_key_runs,
    from_binaries,
    from_lists,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    reduce_segments,
    fingerprint_sets,
    to_binaries,
    to_lists,
)
from quoteloom.llm.steps import (
    document_id,
    hint_shuffle_hash,
    map_texts,
    materialize_and_release_shuffle,
    make_unique_column_name,
    iter_text_chunks,
    text_or_empty,
)
from quoteloom.llm.token_tally import hash_to_cell, estimate_token_frequencies
from quoteloom.llm.words import Words
from quoteloom.operators.stack import union_by_name

SIMILARITY_THRESHOLD = 0.8
# Words above this frequency are hot keys. Lines with one in their prefix become candidates without
# filtering, and step 4 splits that word's entries into slices.
HOT_WORD_COUNT = 1 << 16
SLICE_ENTRIES = 512
EFFORT_GROWTH = 64

_LINE_KEY = ["doc_id", "line"]
_CANDIDATE_LINE_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("line", "<i4")])
_TARGET, _PROBE, _UNFINISHED = range(3)


def remove_duplicate_lines(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    listed_as: str = "removed_lines",
) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines` from ``text``, keeping every input row.

    Removed line numbers are written to the ``listed_as`` column, replacing any input column of that
    name. All other columns are kept. A text with all its lines removed becomes empty, and a null
    text stays null.
    """
    join_key = make_unique_column_name(documents, f"{listed_as}_owner")
    removed_column = make_unique_column_name(documents, f"{listed_as}_found")
    duplicates_by_document = (
        find_duplicate_lines(documents, similarity)
        .groupBy(col("doc_id").alias(join_key))
        .agg(sort_array(collect_set("line")).alias(removed_column))
    )

    @arrow_udf("string")
    def remove_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
        lines, counts, _, _, line_idx = _select_lines(texts, line_numbers)
        keep_mask = np.ones(len(lines), bool)
        keep_mask[line_idx] = False
        remaining_lines = to_lists(
            lines.filter(keep_mask), reduce_segments(np.add, keep_mask, counts)
        )
        return pc.if_else(texts.is_valid(), pc.binary_join(remaining_lines, "\n"), None)

    joined = documents.join(
        hint_shuffle_hash(duplicates_by_document),
        col("doc_id") == col(join_key),
        "left",
    )
    line_numbers = coalesce(removed_column, array().cast("array<int>"))
    # Mark the UDF nondeterministic so a downstream filter on the text does not evaluate it twice.
    text = remove_lines.asNondeterministic()(col("text").cast("string"), line_numbers)
    return joined.withColumns({"text": text, listed_as: line_numbers}).drop(
        join_key, removed_column
    )


def find_duplicate_lines(
    documents: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line`` of each near-duplicate of an earlier line.

    Lines match if their Jaccard similarity is at least ``similarity``. The earlier line may itself
    be a duplicate. Lines without words, null texts and rows with a null id are ignored. Rows that
    share an id form one document: its lines with the same number are not compared with each other,
    and are flagged together.
    """
    threshold = Threshold.of(similarity)
    texts = documents.select(document_id(), text_or_empty()).where(
        col("doc_id").isNotNull()
    )
    word_counts = estimate_token_frequencies(texts.select("text"), _iter_word_hashes)
    frequency_levels = quantise_counts(word_counts)
    candidates = _find_candidate_lines(
        texts,
        frequency_levels,
        threshold,
        expected=word_counts.sum() * (1.02 - similarity),
    )
    candidates = materialize_and_release_shuffle(candidates, "suspects")
    by_fingerprint = _build_token_sets(texts, candidates, frequency_levels).groupBy(
        "fingerprint"
    )
    first_occurrence = F.min(struct(*_LINE_KEY, "tokens")).alias("first")
    distinct_sets = materialize_and_release_shuffle(
        by_fingerprint.agg(first_occurrence).select("first.*"), "distinct-lines"
    )
    candidate_keys = candidates.select("doc_id", explode("lines").alias("line"))
    exact_duplicates = candidate_keys.join(distinct_sets, _LINE_KEY, "left_anti")
    return union_by_name(
        [exact_duplicates, *_iter_verified_duplicates(distinct_sets, threshold)]
    ).distinct()


def _iter_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (Words.of(chunk["text"]).hashes() for chunk in iter_text_chunks(batches))


def _find_candidate_lines(
    texts: DataFrame,
    frequency_levels: np.ndarray,
    threshold: Threshold,
    expected: float,
) -> DataFrame:
    """Return the ``lines`` that the filters cannot rule out, for each document that has any."""
    hot_level = quantise_counts(HOT_WORD_COUNT)

    def emit_prefix_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            word_counts, line_counts = words.per_line()
            line_keys = np.repeat(
                chunk["doc_id"].to_numpy(), line_counts
            ), concat_ranges(0, line_counts)
            token_sets = build_frequency_ordered_sets(
                words.hashes(), word_counts, frequency_levels
            )
            entries = build_prefix_entries(*line_keys, *token_sets, threshold)
            entry_levels = frequency_levels[hash_to_cell(entries["key"])]
            is_hot = entry_levels > hot_level
            entries["key"][is_hot], entries["role"][is_hot] = (
                _hash_entries(entries[is_hot]),
                _UNFINISHED,
            )
            yield entries.compress(entry_levels > 0)

    def select_candidates(entries: np.ndarray) -> np.ndarray:
        is_hot = entries["role"] == _UNFINISHED
        index = PrefixIndex(entries.compress(~is_hot), threshold)
        candidates = np.concatenate([entries.compress(is_hot), index.suspects()])
        candidates["key"] = make_partition_keys(candidates["doc_id"])
        return candidates[list(_CANDIDATE_LINE_DTYPE.names)].astype(
            _CANDIDATE_LINE_DTYPE
        )

    def group_by_document(candidates: np.ndarray) -> Iterator[list]:
        candidates = candidates.take(np.argsort(candidates["doc_id"]))
        starts, counts = find_equal_key_runs(candidates["doc_id"])
        yield [
            candidates["doc_id"][starts],
            to_lists(*deduplicate_segments(candidates["line"], counts)),
        ]

    num_buckets = choose_bucket_count(texts.sparkSession, expected)
    token_shuffle = Post(PREFIX_ENTRY_DTYPE, num_buckets)
    document_shuffle = Post(_CANDIDATE_LINE_DTYPE, num_buckets)
    candidate_lines = token_shuffle.forward(
        token_shuffle.send(texts, emit_prefix_entries),
        select_candidates,
        document_shuffle,
    )
    return document_shuffle.deliver(
        candidate_lines, group_by_document, "doc_id long, lines array<int>"
    )


def _build_token_sets(
    texts: DataFrame, candidates: DataFrame, frequency_levels: np.ndarray
) -> DataFrame:
    def tokenize(batch: pa.RecordBatch) -> list:
        lines, _, row_idx, line_numbers, line_idx = _select_lines(
            batch["text"], batch["lines"]
        )
        words = Words.of(lines.take(line_idx))
        tokens, sizes = build_frequency_ordered_sets(
            words.hashes(), words.per_text(), frequency_levels
        )
        set_columns = fingerprint_sets(tokens, sizes), to_binaries(tokens, sizes)
        return [batch["doc_id"].take(row_idx), line_numbers, *set_columns]

    schema = "doc_id long, line int, fingerprint binary, tokens binary"
    token_sets = map_texts(
        texts.join(hint_shuffle_hash(candidates), "doc_id"), tokenize, schema
    )
    return token_sets.where(length("tokens") > 0)


def _iter_verified_duplicates(
    token_sets: DataFrame, threshold: Threshold
) -> Iterator[DataFrame]:
    """Yield, for each search round, the keys of the lines with a verified earlier match."""

    def iter_prefix_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield extract_prefixes(*_unpack_token_sets(batch["tokens"]), threshold)

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        packed_sets = [
            tokens.cast(pa.binary()).fill_null(b"") for tokens in (left, right)
        ]
        sizes = [_unpack_token_sets(tokens)[1] for tokens in packed_sets]
        _, union_sizes = deduplicate_segments(
            *_unpack_token_sets(pc.binary_join_element_wise(*packed_sets, b""))
        )
        return pa.array(threshold.is_met(sum(sizes) - union_sizes, *sizes))

    other_sets = token_sets.toDF("other_id", "other_line", "other_tokens")
    target_counts = probe_counts = estimate_token_frequencies(
        token_sets.select("tokens"), iter_prefix_tokens
    )
    probe_sets, search_budget = token_sets, 1
    while True:
        match_results = materialize_and_release_shuffle(
            _generate_candidate_pairs(
                probe_sets,
                token_sets,
                probe_counts,
                target_counts,
                threshold,
                search_budget,
            )
            .join(probe_sets, _LINE_KEY)
            .join(other_sets, ["other_id", "other_line"], "left")
            .withColumn("matched", is_similar("tokens", "other_tokens"))
            .groupBy(*_LINE_KEY)
            .agg(bool_or("matched").alias("matched"), bool_or("more").alias("more")),
            "verdicts",
        )
        yield match_results.where("matched").select(*_LINE_KEY)
        unresolved = match_results.where(col("more") & ~col("matched"))
        if unresolved.isEmpty():
            return
        probe_sets = materialize_and_release_shuffle(
            probe_sets.join(unresolved, _LINE_KEY, "left_semi"), "searching"
        )
        probe_counts = estimate_token_frequencies(
            probe_sets.select("tokens"), iter_prefix_tokens
        )
        search_budget *= EFFORT_GROWTH


def _generate_candidate_pairs(
    probe_sets: DataFrame,
    target_sets: DataFrame,
    probe_counts: np.ndarray,
    target_counts: np.ndarray,
    threshold: Threshold,
    search_budget: int,
) -> DataFrame:
    """Pair probe lines with earlier lines to verify; ``more`` flags probes with more to search.

    ``probe_counts`` and ``target_counts`` hold each side's prefix token frequencies. A token's
    targets are partitioned into slices and its probes into lanes, so that each tile (one slice and
    one lane) fits in a task. A probe searches up to ``search_budget`` slices, and takes up to
    ``search_budget`` of the nearest candidates from each.
    """
    num_slices = np.ceil(target_counts / SLICE_ENTRIES).astype(np.int32)
    probes_per_slice = (
        probe_counts * np.minimum(num_slices, search_budget) / np.maximum(num_slices, 1)
    )
    num_lanes = np.ceil(probes_per_slice / SLICE_ENTRIES).astype(np.int32)
    expected_entries = float(probes_per_slice @ num_slices + target_counts @ num_lanes)
    num_slices, num_lanes = (
        table.astype(np.min_scalar_type(table.max()))
        for table in (num_slices, num_lanes)
    )

    def emit_tiled_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            tokens, sizes = _unpack_token_sets(batch["tokens"])
            line_keys = batch["doc_id"].to_numpy(), batch["line"].to_numpy()
            entries = build_prefix_entries(*line_keys, tokens, sizes, threshold)
            entries["role"] = np.repeat(
                batch["role"].to_numpy(), threshold.prefix_length(sizes)
            )
            cells = hash_to_cell(entries["key"])
            yield from _replicate_to_tiles(
                entries,
                num_slices[cells].astype(int),
                num_lanes[cells].astype(int),
                search_budget,
            )

    def select_nearest_candidates(entries: np.ndarray) -> Iterator[list]:
        is_target = entries["role"] == _TARGET
        probes = PrefixIndex(entries.compress(~is_target), threshold)
        targets = PrefixIndex(entries.compress(is_target), threshold)
        for probe_idx, target_idx, distances in probes.pairs_with(targets):
            earlier_pairs = np.flatnonzero(
                probes.compare_places(probe_idx, targets, target_idx) > 0
            )
            order = earlier_pairs[
                np.argsort((probe_idx << 8 | distances)[earlier_pairs])
            ]
            starts, counts = find_equal_key_runs(probe_idx[order])
            capped_counts = np.minimum(counts, search_budget)
            best = order[concat_ranges(starts, capped_counts)]
            later = probes.entries.take(probe_idx[best])
            earlier = targets.entries.take(target_idx[best])
            has_more = np.repeat(counts > search_budget, capped_counts)
            yield [
                later["doc_id"],
                later["line"],
                earlier["doc_id"],
                earlier["line"],
                has_more,
            ]
        unfinished = entries.compress(entries["role"] == _UNFINISHED)
        nulls = [None] * len(unfinished)
        yield [
            unfinished["doc_id"],
            unfinished["line"],
            nulls,
            nulls,
            np.ones(len(unfinished), bool),
        ]

    probe_rows = probe_sets.withColumn("role", lit(_PROBE))
    target_rows = target_sets.withColumn("role", lit(_TARGET))
    schema = "doc_id long, line int, other_id long, other_line int, more boolean"
    shuffle = Post(
        PREFIX_ENTRY_DTYPE,
        choose_bucket_count(target_sets.sparkSession, expected_entries),
    )
    pairs = shuffle.deliver(
        shuffle.send(probe_rows.unionByName(target_rows), emit_tiled_entries),
        select_nearest_candidates,
        schema,
    )
    return pairs.groupBy(*_LINE_KEY, "other_id", "other_line").agg(
        bool_or("more").alias("more")
    )


def _replicate_to_tiles(
    entries: np.ndarray,
    num_slices: np.ndarray,
    num_lanes: np.ndarray,
    search_budget: int,
) -> Iterator[np.ndarray]:
    """Replicate entries across tiles, salting each key with its slice and lane.

    A target is copied to every lane of its slice, and a probe to its own lane of up to
    ``search_budget`` slices.
    """
    is_probe = entries["role"] == _PROBE
    entries["role"][is_probe & (num_slices > search_budget)] = _UNFINISHED
    hashes = (_hash_entries(entries) >> np.uint64(2)).view(np.int64)
    num_replicas = np.where(is_probe, np.minimum(num_slices, search_budget), num_lanes)
    for chunk in slice_by_weight(num_replicas, 256 * SLICE_ENTRIES):
        entry_idx = chunk.start + lengths_to_segment_ids(num_replicas[chunk])
        replica_idx = concat_ranges(0, num_replicas[chunk])
        slice_ids = (
            hashes[entry_idx] + replica_idx * is_probe[entry_idx]
        ) % num_slices[entry_idx]
        lane_ids = np.where(
            is_probe[entry_idx],
            hashes[entry_idx] // num_slices[entry_idx] % num_lanes[entry_idx],
            replica_idx,
        )
        tiled = entries.take(entry_idx)
        tiled["key"] ^= mix64((slice_ids << 32 | lane_ids).view(np.uint64))
        yield tiled


def _unpack_token_sets(packed_sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary token sets into flat tokens and set sizes.

    Sets are stored as binary so that Spark copies each one as a single value.
    """
    data, lengths = from_binaries(packed_sets)
    return data.view(np.uint64), lengths // 8


def _hash_entries(entries: np.ndarray) -> np.ndarray:
    """Hash each entry's line key and token."""
    line_hashes = mix64(entries["doc_id"].astype(np.uint64)) + entries["line"].astype(
        np.uint64
    )
    return mix64(line_hashes ^ entries["key"])


def _select_lines(texts: pa.Array, line_numbers: pa.Array) -> tuple:
    """Split texts into lines and locate the requested ones, skipping numbers past the last line.

    Return the flattened lines, the line count per text, and each requested line's row index, line
    number and index into the flattened lines.
    """
    lines = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
    line_counts = lines.value_lengths().to_numpy()
    requested, requested_counts = from_lists(line_numbers)
    row_idx = lengths_to_segment_ids(requested_counts)
    in_range = requested < line_counts[row_idx]
    row_idx = row_idx[in_range]
    requested = requested[in_range]
    return (
        lines.flatten(),
        line_counts,
        row_idx,
        requested,
        lengths_to_offsets(line_counts)[row_idx] + requested,
    )
