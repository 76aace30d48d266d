"""A byte-level BPE vocabulary with batch encoding and decoding."""

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quoteloom.llm.merge_trees import NO_TOKEN, merge_single_piece, merge_piece_batch
from quoteloom.llm.ragged import (
    from_binaries,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    to_binaries,
)

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for the rank files: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum number of characters the pattern can look ahead past the end of a pre-token.
SPLIT_LOOKAHEAD = 2

_LEAVES_PER_STEP = 1 << 16
_MIN_PIECES_PER_STEP = 8


class Vocabulary:
    """BPE tokens indexed by rank. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.splitter = regex.compile(SPLIT_PATTERN)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._joined = np.array([*merges.values(), NO_TOKEN])

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with a base64 token and its rank per line, from TOKENIZER_DIR by default."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def split(self, texts: Iterable[str]) -> tuple[pa.Array, np.ndarray]:
        """Split one or more texts and return the pre-tokens and their count per text."""
        pieces = [pa.array(self.splitter.findall(text), pa.string()) for text in texts]
        return pa.concat_arrays(pieces), np.array(
            [len(text_pieces) for text_pieces in pieces]
        )

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their count per pre-token, encoding each distinct pre-token once."""
        dict_array = pieces.dictionary_encode()
        ids, starts, counts = self._encode_distinct(
            dict_array.dictionary.cast(pa.binary())
        )
        indices = dict_array.indices.to_numpy()
        return ids[concat_ranges(starts[indices], counts[indices])], counts[indices]

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Return the number of token ids `encode` produces for each pre-token."""
        dict_array = pieces.dictionary_encode()
        _, _, counts = self._encode_distinct(dict_array.dictionary.cast(pa.binary()))
        return counts[dict_array.indices.to_numpy()]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes, or to null if it contains an unknown id."""
        in_range = (ids >= 0) & (ids < len(self.tokens))
        indices = pa.array(np.where(in_range, ids, 0).astype(np.int32), mask=~in_range)
        data, sizes = from_binaries(self.tokens.take(indices))
        decoded = to_binaries(data, reduce_segments(np.add, sizes, counts))
        return pc.if_else(
            reduce_segments(np.add, sizes == 0, counts) == 0, decoded, None
        )

    def _encode_distinct(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each piece's start offset and token count."""
        starts, counts = np.zeros((2, len(pieces)), np.int64)
        id_chunks, offset = [], 0
        for rows, ids, lengths in self._merge(pieces):
            starts[rows], counts[rows] = (
                offset + lengths_to_offsets(lengths)[:-1],
                lengths,
            )
            id_chunks.append(ids.astype(np.int32))
            offset += len(ids)
        return np.concatenate(id_chunks), starts, counts

    def _merge(
        self, pieces: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (rows, ids, counts) for exact token matches, then for batches of similar length."""
        exact_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        rows = np.flatnonzero(exact_ids >= 0)
        yield rows, exact_ids[rows], np.ones(len(rows), np.int64)
        heights = np.frexp(pc.binary_length(pieces).to_numpy() - 1)[1]
        for height in np.unique(heights[exact_ids < 0]).tolist():
            bucket_rows = np.flatnonzero((heights == height) & (exact_ids < 0))
            batch_size = max(_LEAVES_PER_STEP >> height, 1)
            for rows in np.split(
                bucket_rows, range(batch_size, len(bucket_rows), batch_size)
            ):
                if len(rows) >= _MIN_PIECES_PER_STEP:
                    data, lengths = from_binaries(pieces.take(rows))
                    yield rows, *merge_piece_batch(
                        self._byte_ids[data], lengths, height, self._join
                    )
                else:
                    merged = [
                        merge_single_piece(piece, self._ranks)
                        for piece in pieces.take(rows).tolist()
                    ]
                    yield rows, np.array([*chain(*merged)]), np.array(
                        [*map(len, merged)]
                    )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._joined[self._pairs.get_indexer(left << 32 | right)]

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        tokens = self.tokens.to_numpy(zero_copy_only=False)
        return {token: rank for rank, token in enumerate(tokens) if token}
