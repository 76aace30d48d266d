"""Words, lines and shingles of a batch of texts, as arrays of 64-bit hashes.

Words are split on ASCII whitespace and only A-Z is lowercased. Lines are split on line feeds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteloom.llm.ragged import (
    from_binaries,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)

LINE_FEED = 10

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word offsets into ``data``, a byte buffer of texts that are each followed by a line feed."""

    data: np.ndarray
    text_ends: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        lowercased = pc.ascii_lower(texts.cast(pa.string()))
        data, sizes = from_binaries(pc.binary_join_element_wise(lowercased, "", "\n"))
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        return cls(
            data,
            np.cumsum(sizes),
            boundaries[::2].copy(),
            boundaries[1::2] - boundaries[::2],
        )

    def per_text(self) -> np.ndarray:
        """Return the number of words in each text."""
        return _count_before(self.starts, self.text_ends)

    def per_line(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count per line and the line count per text."""
        line_ends = np.flatnonzero(self.data == LINE_FEED)
        return _count_before(self.starts, line_ends), _count_before(
            line_ends, self.text_ends
        )

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(blocks[offsets] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_block_counts)
        tail_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + tail_offsets,
            self.lengths[word_indices] - tail_offsets,
        )
        hashes[long_word_indices] += reduce_segments(
            np.add, tail_hashes, tail_block_counts
        )
        return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` words; return the hashes and their count per text.

    A text shorter than ``width`` produces one shingle, and a text without words produces none.
    """
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        rolling_hashes *= np.uint64(0xD1342543DE82EF95)
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return (
        mix64(rolling_hashes[concat_ranges(offsets[:-1], shingle_counts)]),
        shingle_counts,
    )


def _count_before(positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, ends), prepend=0)
