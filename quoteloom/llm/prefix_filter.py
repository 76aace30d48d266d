"""Candidate filters for an exact set-similarity join over a prefix index.

Under a global token ordering, two similar sets share at least one prefix token. The length and
positional filters follow Xiao et al., "Efficient similarity joins for near duplicate detection",
2008; the parity bitmap follows Sandes et al., "Bitmap filter", 2017. None has false negatives.
"""

from collections.abc import Iterator

import numpy as np

from quoteloom.llm.jaccard import Threshold
from quoteloom.llm.ragged import (
    deduplicate_segments,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    reduce_segments,
    group_order_by_segment,
)
from quoteloom.llm.token_tally import hash_to_cell

PAIR_BATCH_SIZE = 1 << 17

# One token of a line's prefix. Each token of the line flips one of the 128 bits of ``parity``.
PREFIX_ENTRY_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("parity", "<u8", 2),
        ("line", "<i4"),
        ("size", "<i4"),
        ("position", "<i4"),
        ("role", "<i4"),
    ]
)


def quantise_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantise token counts to a one-byte logarithmic scale. A count of 1 maps to 0."""
    return np.ceil(5 * np.log2(np.maximum(counts, 1), dtype=np.float32)).astype(
        np.uint8
    )


def build_frequency_ordered_sets(
    word_hashes: np.ndarray, lengths: np.ndarray, frequency_levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each segment's words and sort by their cell's quantised count, then by hash."""
    tokens, sizes = deduplicate_segments(word_hashes, lengths)
    frequency_order = np.argsort(frequency_levels[hash_to_cell(tokens)], kind="stable")
    return tokens[group_order_by_segment(frequency_order, sizes)], sizes


def extract_prefixes(
    tokens: np.ndarray, sizes: np.ndarray, threshold: Threshold
) -> np.ndarray:
    """Return the prefix tokens of each ordered set, concatenated."""
    return tokens[
        concat_ranges(lengths_to_offsets(sizes)[:-1], threshold.prefix_length(sizes))
    ]


def build_prefix_entries(
    doc_ids: np.ndarray,
    line_numbers: np.ndarray,
    tokens: np.ndarray,
    sizes: np.ndarray,
    threshold: Threshold,
) -> np.ndarray:
    """Build one `PREFIX_ENTRY_DTYPE` record per prefix token, keyed by that token."""
    line_entries = np.zeros(len(sizes), PREFIX_ENTRY_DTYPE)
    line_entries["doc_id"], line_entries["line"], line_entries["size"] = (
        doc_ids,
        line_numbers,
        sizes,
    )
    bits = np.uint64(1) << (tokens & np.uint64(63))
    upper_bits = bits * (tokens >> np.uint64(6) & np.uint64(1))
    for half, masks in enumerate((upper_bits, bits ^ upper_bits)):
        line_entries["parity"][:, half] = reduce_segments(np.bitwise_xor, masks, sizes)
    prefix_lengths = threshold.prefix_length(sizes)
    entries = np.repeat(line_entries, prefix_lengths)
    entries["key"], entries["position"] = extract_prefixes(
        tokens, sizes, threshold
    ), concat_ranges(0, prefix_lengths)
    return entries


class PrefixIndex:
    """An index of one bucket's prefix entries, sorted by key and then by set size."""

    def __init__(self, entries: np.ndarray, threshold: Threshold):
        self.threshold = threshold
        self.entries = entries.take(
            np.argsort(_pack_key_and_size(entries, entries["size"]))
        )
        self.sizes = self.entries["size"].astype(np.int64)
        self.parity = self.entries["parity"].T.copy()
        # Positional filter: if this is the first shared token, no earlier token adds to the overlap.
        max_overlap = self.sizes - self.entries["position"]
        self.largest = np.minimum(
            threshold.largest_partner(self.sizes, max_overlap), 2**32 - 1
        )

    def pairs_with(self, targets: "PrefixIndex") -> Iterator[tuple[np.ndarray, ...]]:
        """Join these entries to ``targets`` on key and yield the pairs that pass all filters.

        Yields the indexes on both sides and a lower bound on the number of differing tokens. Pairs
        come in bounded batches, and one entry's pairs are never split across batches.
        """
        sort_keys = _pack_key_and_size(targets.entries, targets.sizes)
        starts = sort_keys.searchsorted(
            _pack_key_and_size(self.entries, self.threshold.least_overlap(self.sizes))
        )
        ends = sort_keys.searchsorted(
            _pack_key_and_size(self.entries, self.largest), "right"
        )
        counts = np.maximum(ends - starts, 0)
        for batch in slice_by_weight(counts, PAIR_BATCH_SIZE):
            probe_idx = batch.start + lengths_to_segment_ids(counts[batch])
            target_idx = concat_ranges(starts[batch], counts[batch])
            yield self._filtered(probe_idx, targets, target_idx)

    def suspects(self) -> np.ndarray:
        """Return the entries that have a candidate match in another line.

        One match is enough, and duplicates or near duplicates are usually adjacent in the index.
        Only entries without an adjacent match search their full range, so the cost of a duplicate
        cluster is linear in its size.
        """
        keys = self.entries["key"]
        adjacent_idx = np.flatnonzero(keys[1:] == keys[:-1])
        probe_idx, target_idx, _ = self._filtered(adjacent_idx, self, adjacent_idx + 1)
        has_adjacent_match = np.zeros(len(keys), bool)
        has_adjacent_match[probe_idx] = has_adjacent_match[target_idx] = True
        remaining = PrefixIndex(
            self.entries.compress(~has_adjacent_match), self.threshold
        )
        has_range_match = np.zeros(len(remaining.entries), bool)
        for probe_idx, target_idx, _ in remaining.pairs_with(self):
            has_range_match[
                probe_idx[remaining.compare_places(probe_idx, self, target_idx) != 0]
            ] = True
        return np.concatenate(
            [
                self.entries.compress(has_adjacent_match),
                remaining.entries.compress(has_range_match),
            ]
        )

    def compare_places(
        self, probe_idx: np.ndarray, targets: "PrefixIndex", target_idx: np.ndarray
    ) -> np.ndarray:
        """Compare pairs by ``(doc_id, line)``: positive if the probe is later, zero if equal."""
        doc_id = self.entries["doc_id"][probe_idx]
        target_doc_id = targets.entries["doc_id"][target_idx]
        line_diff = (
            self.entries["line"][probe_idx] - targets.entries["line"][target_idx]
        )
        return np.select(
            [doc_id > target_doc_id, doc_id < target_doc_id], [1, -1], line_diff
        )

    def _filtered(
        self, probe_idx: np.ndarray, targets: "PrefixIndex", target_idx: np.ndarray
    ) -> tuple:
        parity_halves = zip(self.parity, targets.parity)
        hamming_distance = sum(
            np.bitwise_count(probe_bits[probe_idx] ^ target_bits[target_idx])
            for probe_bits, target_bits in parity_halves
        )
        probe_size = self.sizes[probe_idx]
        target_size = targets.sizes[target_idx]
        max_overlap = (probe_size + target_size - hamming_distance) >> 1
        bitmap_matches = np.flatnonzero(
            self.threshold.is_met(max_overlap, probe_size, target_size)
        )
        candidates = bitmap_matches[
            probe_size[bitmap_matches] <= targets.largest[target_idx[bitmap_matches]]
        ]
        return (
            probe_idx[candidates],
            target_idx[candidates],
            hamming_distance[candidates],
        )


def _pack_key_and_size(entries: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return entries["key"] << np.uint64(32) | sizes.astype(np.uint64)
