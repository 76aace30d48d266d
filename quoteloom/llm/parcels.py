"""Group large numbers of small NumPy records by key while shuffling few Spark rows.

For an index with one entry per word, Spark's per-row overhead would far exceed the data itself.
Instead, each row is a packed block (the ``parcel`` column) of all the records a task has buffered
for one key bucket. Blocks are byte-transposed so that shuffle compression removes unused bytes.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm.ragged import find_equal_key_runs, batch_by_weight, mix64
from quoteloom.llm.steps import map_partitions
from quoteloom.session import shuffle_width

MAX_RECORDS_IN_MEMORY = 400_000

_PACKED_RECORDS_SCHEMA = "bucket long, parcel binary"
_HALF_KEY_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Post:
    """A packed shuffle that groups records of dtype ``layout`` by their ``key`` hash.

    Keys are truncated to 32 bits and prefixed with the bucket id, so consumers must tolerate
    occasional collisions. Producers must either bound the number of records per key or supply a
    ``combine`` function that reduces sorted records. The combiner runs before the shuffle and
    again while each bucket is read.
    """

    layout: np.dtype
    buckets: int
    combine: Callable[[np.ndarray], np.ndarray] | None = None

    def send(
        self,
        df: DataFrame,
        map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    ) -> DataFrame:
        """Apply ``map_fn`` to each partition and pack the resulting records into blocks."""
        return map_partitions(
            df, lambda batches: self._pack(map_fn(batches)), _PACKED_RECORDS_SCHEMA
        )

    def forward(
        self,
        packed_df: DataFrame,
        transform_fn: Callable[[np.ndarray], np.ndarray],
        next_shuffle: "Post",
    ) -> DataFrame:
        """Apply ``transform_fn`` to each bucket and repack the results for ``next_shuffle``."""
        return next_shuffle.send(
            _repartition_by_bucket(packed_df),
            lambda batches: map(transform_fn, self._unpack(batches)),
        )

    def deliver(
        self,
        packed_df: DataFrame,
        reduce_fn: Callable[[np.ndarray], Iterable[Sequence]],
        schema: str,
    ) -> DataFrame:
        """Pass each bucket, sorted by key, to ``reduce_fn``, which yields columns of ``schema``."""

        def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            return chain.from_iterable(map(reduce_fn, self._unpack(batches)))

        return map_partitions(
            _repartition_by_bucket(packed_df), reduce_partition, schema
        )

    def _pack(self, records: Iterable[np.ndarray]) -> Iterator[list]:
        for chunks in batch_by_weight(records, MAX_RECORDS_IN_MEMORY):
            for chunk in chunks:
                bucket = (chunk["key"] >> _HALF_KEY_BITS) * np.uint64(
                    self.buckets
                ) >> _HALF_KEY_BITS
                chunk["key"] = bucket << _HALF_KEY_BITS | chunk["key"] & _LOW_HALF_MASK
            merged = self._merged(chunks)
            bucket = (merged["key"] >> _HALF_KEY_BITS).astype(np.int64)
            starts, _ = find_equal_key_runs(bucket)
            blocks = np.split(
                merged.view(np.uint8).reshape(len(merged), -1), starts[1:]
            )
            yield [bucket[starts], [block.T.ravel().tobytes() for block in blocks]]

    def _unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        batch_slices = (
            batch.slice(start, length)
            for batch in batches
            for start, length in zip(*find_equal_key_runs(batch["bucket"].to_numpy()))
        )
        for _, bucket_slices in groupby(
            batch_slices, lambda batch_slice: batch_slice["bucket"][0].as_py()
        ):
            records = np.empty(0, self.layout)
            for chunks in batch_by_weight(
                map(self._opened, bucket_slices), 2 * MAX_RECORDS_IN_MEMORY
            ):
                records = self._merged([records, *chunks])
            yield records

    def _opened(self, batch: pa.RecordBatch) -> np.ndarray:
        blocks = (
            np.frombuffer(block, np.uint8) for block in batch["parcel"].to_pylist()
        )
        decoded = [
            block.reshape(self.layout.itemsize, -1).T.ravel() for block in blocks
        ]
        return np.concatenate(decoded).view(self.layout)

    def _merged(self, chunks: list[np.ndarray]) -> np.ndarray:
        records = np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
            self.layout
        )
        records = records.take(np.argsort(records["key"].copy()))
        return self.combine(records) if self.combine else records


def choose_bucket_count(spark: SparkSession, num_records: float) -> int:
    """Return a bucket count high enough to fit each bucket in memory and balance the tasks."""
    return max(math.ceil(num_records / MAX_RECORDS_IN_MEMORY), 3 * shuffle_width(spark))


def make_partition_keys(doc_ids: np.ndarray) -> np.ndarray:
    """Return keys that only select each document's bucket. The zeroed low bits compress away."""
    return mix64(doc_ids.astype(np.uint64)) << _HALF_KEY_BITS


def _repartition_by_bucket(packed_df: DataFrame) -> DataFrame:
    return packed_df.repartition("bucket").sortWithinPartitions("bucket")
