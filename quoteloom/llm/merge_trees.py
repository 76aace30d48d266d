"""Byte-pair merging with segment trees.

Each leaf represents a byte position. If a token starts there, the leaf holds a packed key: the rank
of that token merged with the next in the high bits, and the position in the low 32 bits. Internal
nodes hold the minimum of their children, so the root is the leftmost pair with the lowest rank.
A merge updates three leaves and their ancestors.
"""

from collections.abc import Callable, Mapping

import numpy as np

from quoteloom.llm.ragged import concat_ranges

NO_TOKEN = (1 << 31) - 1

_NO_PAIR = NO_TOKEN << 32
_POSITION_MASK = (1 << 32) - 1


def merge_piece_batch(
    byte_ids: np.ndarray,
    lengths: np.ndarray,
    height: int,
    get_pair_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge pieces of 1 to ``2 ** height`` bytes; return token ids and the token count per piece.

    The pieces' trees are concatenated into one array per level, and each iteration applies the next
    merge to every unfinished piece. ``get_pair_ranks`` returns `NO_TOKEN` for unmergeable pairs.
    """
    starts = np.arange(len(lengths)) << height
    sentinel = len(lengths) << height
    ids = np.full(sentinel + 1, NO_TOKEN)
    ids[concat_ranges(starts, lengths)] = byte_ids
    prev_pos = np.arange(-1, sentinel)
    next_pos = np.arange(1, sentinel + 2)
    prev_pos[starts] = next_pos[starts + lengths - 1] = sentinel

    def make_pair_keys(positions: np.ndarray) -> np.ndarray:
        return (
            get_pair_ranks(ids[positions], ids[next_pos[positions]]) << 32 | positions
        )

    levels = [np.full(sentinel, _NO_PAIR)]
    pair_starts = concat_ranges(starts, lengths - 1)
    levels[0][pair_starts] = make_pair_keys(pair_starts)
    for _ in range(height):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

    roots = levels[-1]
    while len(left := roots[roots < _NO_PAIR] & _POSITION_MASK):
        right = next_pos[left]
        ids[left], ids[right] = levels[0][left] >> 32, NO_TOKEN
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        predecessors = prev_pos[left]
        to_update = np.concatenate([left, predecessors[predecessors != sentinel]])
        levels[0][to_update], levels[0][right] = make_pair_keys(to_update), _NO_PAIR
        changed = np.concatenate([to_update, right])
        for child_level, parent_level in zip(levels, levels[1:]):
            min_keys = np.minimum(child_level[changed], child_level[changed ^ 1])
            changed >>= 1
            parent_level[changed] = min_keys
        roots = levels[-1][left >> height]
    token_positions = np.flatnonzero(ids != NO_TOKEN)
    return ids[token_positions], np.bincount(
        token_positions >> height, minlength=len(lengths)
    )


def merge_single_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge one piece into token ids. Used for long pieces, which are too rare to batch well."""
    size = len(piece)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))

    def make_pair_key(pos: int) -> int:
        if next_pos[pos] == size:
            return _NO_PAIR
        return ranks.get(piece[pos : next_pos[next_pos[pos]]], NO_TOKEN) << 32 | pos

    tree = [_NO_PAIR] * size + [make_pair_key(pos) for pos in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(pos: int, key: int) -> None:
        node = size + pos
        while node and tree[node] != key:
            tree[node] = key
            key = min(key, tree[node ^ 1])
            node >>= 1

    while tree[1] < _NO_PAIR:
        left = tree[1] & _POSITION_MASK
        right = next_pos[left]
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        update(right, _NO_PAIR)
        update(left, make_pair_key(left))
        if left:
            update(prev_pos[left], make_pair_key(prev_pos[left]))

    ids, pos = [], 0
    while pos < size:
        ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids
