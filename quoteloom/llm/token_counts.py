"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree over its pre-tokens. A leaf covers a short run of pre-tokens and
each node holds its subtree's character and token counts, so the root holds the document totals. An
edit is mapped to its leaf using the character counts. The text is re-split from that leaf until a
pre-token ends on a leaf boundary past the edit, after which the split is unchanged.
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from quoteloom.llm.ragged import from_lists, concat_ranges, reduce_segments, to_lists
from quoteloom.llm.steps import document_id, map_batches, unicode_text
from quoteloom.llm.vocabulary import SPLIT_LOOKAHEAD, Vocabulary

LEAF_PIECES = 32
MAX_LEAF_PIECES = 4 * LEAF_PIECES

_TOKEN_COUNTS_SCHEMA = "doc_id long, text string, n_tokens long, tree array<int>"
_CHARS, _TOKENS = range(2)


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class CountTree:
    """Segment tree of character and token counts. Root is 1; children are ``2i`` and ``2i + 1``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes.reshape(-1, 2)
        self.width = len(self.nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "CountTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), np.int32)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            children = nodes[width : 2 * width]
            width //= 2
            nodes[width : 2 * width] = children[::2] + children[1::2]
        return cls(nodes)

    @property
    def leaves(self) -> np.ndarray:
        return self.nodes[self.width :]

    def total(self, measure: int) -> int:
        return self.nodes.item(1, measure)

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``offset``."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if offset >= start + (left_chars := self.nodes.item(node, _CHARS)):
                node, start = node + 1, start + left_chars
        return node - self.width, start

    def update(self, leaf: int, counts: np.ndarray) -> None:
        """Set a leaf's counts and propagate the change to its ancestors."""
        path = (self.width + leaf) >> np.arange(self.width.bit_length())
        self.nodes[path] += counts - self.nodes[path[0]]


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and ``tree`` (for later edits) for each input row.

    Null text becomes an empty string with zero tokens. Rows with a null or duplicate id are counted
    like any other row. Extra columns are ignored.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        pieces, pieces_per_text = vocabulary.split(batch["text"].to_pylist())
        leaves_per_text = -(-pieces_per_text // LEAF_PIECES)
        remaining_pieces = np.repeat(
            pieces_per_text, leaves_per_text
        ) - LEAF_PIECES * concat_ranges(0, leaves_per_text)
        leaf_counts = _count_chars_and_tokens(
            pieces, np.minimum(remaining_pieces, LEAF_PIECES), vocabulary
        )
        trees = [
            CountTree.over(leaves)
            for leaves in np.split(leaf_counts, np.cumsum(leaves_per_text)[:-1])
        ]
        return [batch["doc_id"], batch["text"], *_trees_to_columns(trees)]

    return map_batches(
        documents.select(document_id(), unicode_text()),
        count_batch,
        _TOKEN_COUNTS_SCHEMA,
    )


def apply_edits(
    counts_df: DataFrame, edits: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Apply ``edits (doc_id, start, end, replacement)`` to `count_tokens` or `apply_edits` output.

    Returns every row with its updated text, count and tree, plus ``tokens_before``, ``n_edits``
    (edits applied) and ``chars_encoded`` (characters re-encoded). Offsets are code point positions
    in the text before any of these edits, and the end is exclusive. A null replacement deletes.

    Edits are deduplicated by start, keeping the smallest end and then the smallest replacement.
    An edit is skipped if it overlaps a preceding edit, is out of bounds, has a null offset, or
    matches no document. Rows that share an id get the same edits.
    """

    def edit_batch(batch: pa.RecordBatch) -> list:
        nodes, sizes = from_lists(batch["tree"])
        trees = [
            CountTree(tree_nodes)
            for tree_nodes in np.split(nodes.copy(), np.cumsum(sizes)[:-1])
        ]
        texts = batch["text"].to_pylist()
        edit_counts = []
        regions = []
        for row, row_edits in enumerate(batch["edits"].to_pylist()):
            texts[row], applied_edits = _apply_text_edits(
                texts[row], [Edit(**edit) for edit in row_edits or ()]
            )
            edit_counts.append(len(applied_edits))
            regions.append(
                [
                    *_iter_edited_regions(
                        trees[row], texts[row], applied_edits, vocabulary
                    )
                ]
            )
        runs = [
            run
            for row_regions in regions
            for _, region in row_regions
            for run in region
        ]
        pieces = pa.array([piece for run in runs for piece in run], pa.string())
        leaf_counts = iter(
            _count_chars_and_tokens(
                pieces, np.array([*map(len, runs)], np.int64), vocabulary
            )
        )
        chars_encoded = []
        for row, row_regions in enumerate(regions):
            changes = [
                (leaves, [next(leaf_counts) for _ in region])
                for leaves, region in row_regions
            ]
            trees[row] = _update_count_tree(trees[row], changes)
            chars_encoded.append(
                sum(leaf[_CHARS] for _, new_leaves in changes for leaf in new_leaves)
            )
        return [
            batch["doc_id"],
            texts,
            *_trees_to_columns(trees),
            batch["n_tokens"],
            edit_counts,
            chars_encoded,
        ]

    start = col("start").cast("long")
    end = col("end").cast("long")
    replacement = make_valid_utf8(coalesce(col("replacement").cast("string"), lit("")))
    # Deduplicating by start offset bounds each document's edit list by its text length.
    edits_by_doc_df = (
        edits.where((start >= 0) & (start <= end))
        .groupBy(document_id(), start.alias("start"))
        .agg(
            F.min(struct(end.alias("end"), replacement.alias("replacement"))).alias(
                "edit"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "edit.*"))).alias("edits"))
    )
    joined_df = counts_df.select("doc_id", "text", "n_tokens", "tree").join(
        edits_by_doc_df, "doc_id", "left"
    )
    schema = (
        f"{_TOKEN_COUNTS_SCHEMA}, tokens_before long, n_edits int, chars_encoded long"
    )
    return map_batches(joined_df, edit_batch, schema)


def _apply_text_edits(text: str, edits: list[Edit]) -> tuple[str, list[Edit]]:
    """Return the edited text and the applied edits, skipping overlapping or out-of-bounds ones."""
    parts, applied_edits, cursor = [], [], 0
    for edit in edits:
        if cursor <= edit.start and edit.end <= len(text):
            parts += [text[cursor : edit.start], edit.replacement]
            applied_edits.append(edit)
            cursor = edit.end
    return "".join([*parts, text[cursor:]]), applied_edits


def _iter_edited_regions(
    tree: CountTree, edited_text: str, edits: list[Edit], vocabulary: Vocabulary
) -> Iterator[tuple[range, list[list[str]]]]:
    """Yield each leaf range affected by the edits, with the runs of pre-tokens that replace it."""
    pending_edits, shift = deque(edits), 0
    while pending_edits:
        first_leaf, boundary = tree.locate(
            max(pending_edits[0].start - SPLIT_LOOKAHEAD, 0)
        )
        cursor = boundary + shift
        matches, pieces, edit_end = (
            vocabulary.splitter.finditer(edited_text, cursor),
            [],
            0,
        )
        for leaf in range(first_leaf, tree.width):
            boundary += tree.leaves.item(leaf, _CHARS)
            while pending_edits and pending_edits[0].start - SPLIT_LOOKAHEAD < boundary:
                edit_start, edit_end, replacement = pending_edits.popleft()
                shift += len(replacement) - (edit_end - edit_start)
            if edit_end <= boundary:
                while cursor < boundary + shift:
                    pieces.append(next(matches)[0])
                    cursor += len(pieces[-1])
                if cursor == boundary + shift:
                    break
        leaves = range(first_leaf, leaf + 1)
        fits_in_place = len(pieces) <= len(leaves) * MAX_LEAF_PIECES
        num_runs = len(leaves) if fits_in_place else len(pieces) // LEAF_PIECES
        run_offsets = [len(pieces) * run // num_runs for run in range(num_runs + 1)]
        yield leaves, [
            pieces[low:high] for low, high in zip(run_offsets, run_offsets[1:])
        ]


def _update_count_tree(
    tree: CountTree, changes: list[tuple[range, list[np.ndarray]]]
) -> CountTree:
    """Update leaves in place, or rebuild the tree if an insertion needs more leaves."""
    if all(len(old_range) == len(new_leaves) for old_range, new_leaves in changes):
        for old_range, new_leaves in changes:
            for leaf, counts in zip(old_range, new_leaves):
                tree.update(leaf, counts)
        return tree
    parts, cursor = [], 0
    for old_range, new_leaves in changes:
        parts += [tree.leaves[cursor : old_range.start], new_leaves]
        cursor = old_range.stop
    leaves = np.concatenate([*parts, tree.leaves[cursor:]])
    return CountTree.over(leaves[leaves[:, _CHARS] > 0])


def _count_chars_and_tokens(
    pieces: pa.Array, run_lengths: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Count the characters and tokens in each run of pre-tokens."""
    measures = pc.utf8_length(pieces).to_numpy(), vocabulary.count(pieces)
    return np.column_stack(
        [reduce_segments(np.add, measure, run_lengths) for measure in measures]
    )


def _trees_to_columns(trees: list[CountTree]) -> list:
    nodes = np.concatenate([tree.nodes.ravel() for tree in trees])
    sizes = np.array([tree.nodes.size for tree in trees])
    return [[tree.total(_TOKENS) for tree in trees], to_lists(nodes, sizes)]
