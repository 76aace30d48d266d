"""Approximate corpus-wide token counts using a fixed-size table of hash buckets."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteloom.llm.ragged import find_equal_key_runs, from_lists, to_lists
from quoteloom.llm.steps import map_partitions

CELL_BITS = 22

_STRIPE_BITS = 12
_STRIPE_SCHEMA = "stripe long, cells array<int>, counts array<long>"


def hash_to_cell(token_hashes: np.ndarray) -> np.ndarray:
    """Map each token hash to its cell index in the count table."""
    return (token_hashes >> np.uint64(64 - CELL_BITS)).view(np.int64)


def estimate_token_frequencies(
    df: DataFrame,
    extract_tokens: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
) -> np.ndarray:
    """Return the token count per cell, an upper bound on the frequency of any token in that cell.

    Each task builds a partial count table. These are then repartitioned by stripe and summed.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for token_hashes in extract_tokens(batches):
            np.add.at(counts, hash_to_cell(token_hashes), 1)
        yield _to_stripes(counts)

    partial_df = map_partitions(df, count_partition, _STRIPE_SCHEMA).repartition(
        "stripe"
    )
    totals_df = map_partitions(
        partial_df, lambda batches: [_to_stripes(_sum_stripes(batches))], _STRIPE_SCHEMA
    )
    return _sum_stripes(totals_df.toArrow().to_batches())


def _sum_stripes(stripes: Iterable[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in stripes:
        np.add.at(counts, from_lists(batch["cells"])[0], from_lists(batch["counts"])[0])
    return counts


def _to_stripes(counts: np.ndarray) -> list:
    cells = np.flatnonzero(counts > 0)
    starts, lengths = find_equal_key_runs(cells >> _STRIPE_BITS)
    stripe_ids = cells[starts] >> _STRIPE_BITS
    return [
        stripe_ids,
        to_lists(cells.astype(np.int32), lengths),
        to_lists(counts[cells], lengths),
    ]
