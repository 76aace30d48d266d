"""Look up the items of each document in a table too large to broadcast.

Joining one row per word or byte would shuffle many times the corpus size on skewed keys. Instead,
documents are hash-partitioned into blocks of bounded size. Each block joins only its distinct items
to the lookup table, then sums the matched values per document.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from quoteloom.llm.ragged import batch_by_weight, reduce_segments
from quoteloom.llm.steps import (
    parse_arrow_schema,
    document_id,
    limit_arrow_batches,
    map_groups,
    materialize_and_release_shuffle,
    iter_text_chunks,
    text_or_empty,
    unicode_text,
)

BLOCK_BYTES = 16 << 20

_PARTITION_BYTES = 1 << 20
# Each lookup rebuilds the hash table, so batch many items per call to amortise the cost.
_ITEMS_PER_LOOKUP = 2 << 20
_ROW_BYTES = 32

# Maps an array of texts to their flattened items and the item count per text.
ItemExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class ItemizedCorpus:
    """Texts bucketed by ``block``, and each block's distinct items with their training ``count``."""

    texts: DataFrame
    tallies: DataFrame
    itemize: ItemExtractor

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        learn_from: Column | None,
        itemize: ItemExtractor,
        item_type: str,
    ) -> "ItemizedCorpus":
        """Build a corpus whose training rows match ``learn_from``, or are all rows if it is None."""
        spark = documents.sparkSession
        limit_arrow_batches(spark)
        total_bytes = (
            documents.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0]
            or 0
        )
        num_blocks = max(
            math.ceil(total_bytes / BLOCK_BYTES), spark.sparkContext.defaultParallelism
        )
        is_training = (
            lit(True) if learn_from is None else coalesce(learn_from, lit(False))
        )
        texts_df = documents.select(
            document_id(), unicode_text(), is_training.alias("trains")
        )
        texts_df = texts_df.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
        )

        def count_items(block: pa.RecordBatch) -> list:
            partial_counts = []
            for chunk in iter_text_chunks([block], _PARTITION_BYTES):
                for weight, mask in enumerate(
                    (pc.invert(chunk["trains"]), chunk["trains"])
                ):
                    items, counts = (
                        itemize(chunk["text"].filter(mask))[0].value_counts().flatten()
                    )
                    partial_counts.append(
                        pa.table({"item": items, "count": pc.multiply(counts, weight)})
                    )
            by_item = pa.concat_tables(partial_counts).group_by(
                "item", use_threads=False
            )
            totals = by_item.aggregate([("count", "sum")])
            return [
                pa.repeat(block["block"][0], len(totals)),
                totals["item"],
                totals["count_sum"],
            ]

        schema = f"block long, item {item_type}, count long"
        counts_df = materialize_and_release_shuffle(
            map_groups(texts_df.groupBy("block"), count_items, schema), "tallies"
        )
        return cls(texts_df.drop("trains"), counts_df, itemize)

    def counts(self) -> DataFrame:
        """Return each ``item`` in the corpus with its training ``count``, which may be 0."""
        return self.tallies.groupBy("item").agg(F.sum("count").alias("count"))

    def add_up(self, values: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, number of ``items`` and sums of their lookup values.

        ``values`` must have one row per ``item``, and its other columns must be numeric.
        """
        value_dtypes = values.drop("item").dtypes
        schema = ", ".join(["doc_id long, items long", *map(" ".join, value_dtypes)])
        arrow_schema = parse_arrow_schema(schema)
        itemize = self.itemize

        def sum_item_values(texts: pa.Table, lookup: pa.Table) -> pa.Table:
            lookup_keys = lookup["item"].combine_chunks()
            value_columns = [lookup[name].to_numpy() for name, _ in value_dtypes]
            chunks = iter_text_chunks(texts.to_batches())
            itemized = ((chunk["doc_id"], *itemize(chunk["text"])) for chunk in chunks)
            output_batches = []
            for batch in batch_by_weight(
                itemized, _ITEMS_PER_LOOKUP, lambda chunk: len(chunk[1])
            ):
                indices = pc.index_in(
                    pa.chunked_array([items for _, items, _ in batch]), lookup_keys
                )
                for doc_ids, items, counts in batch:
                    chunk_indices, indices = (
                        indices[: len(items)].to_numpy(),
                        indices[len(items) :],
                    )
                    sums = [
                        reduce_segments(np.add, column[chunk_indices], counts)
                        for column in value_columns
                    ]
                    output_batches.append(
                        pa.record_batch([doc_ids, counts, *sums], schema=arrow_schema)
                    )
            return pa.Table.from_batches(output_batches, arrow_schema)

        lookup_by_block = (
            self.tallies.drop("count").join(values, "item").groupBy("block")
        )
        sums_df = (
            self.texts.groupBy("block")
            .cogroup(lookup_by_block)
            .applyInArrow(sum_item_values, schema)
        )
        return materialize_and_release_shuffle(sums_df, "sums")
