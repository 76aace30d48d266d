"""Byte-level BPE encoding and decoding of documents, without a shuffle.

The vocabulary is serialised in the task closure; its size does not depend on the corpus.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, when

from quoteloom.llm.ragged import (
    from_binaries,
    from_lists,
    reduce_segments,
    to_binaries,
    to_lists,
)
from quoteloom.llm.steps import document_id, map_batches, unicode_text
from quoteloom.llm.vocabulary import Vocabulary

PACKED_ID = np.dtype("<u4")


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize the full text of each row, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers
    as read by training data loaders. No special tokens are added, and pairs of equal rank merge
    leftmost first. Null or empty text yields no ids. Rows with a null or duplicate ``doc_id`` are
    encoded normally, and other columns are ignored.
    """

    def encode(batch: pa.RecordBatch) -> list:
        pieces, pieces_per_text = vocabulary.split(batch["text"].to_pylist())
        ids, ids_per_piece = vocabulary.encode(pieces)
        counts = reduce_segments(np.add, ids_per_piece, pieces_per_text)
        column = (
            to_binaries(ids.astype(PACKED_ID), counts)
            if packed
            else to_lists(ids, counts)
        )
        return [batch["doc_id"], counts, column]

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return map_batches(documents.select(document_id(), unicode_text()), encode, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, in array or packed form, into a binary ``decoded`` column.

    The result is null if the ids are null, truncated or include an out-of-vocabulary id. An
    existing ``decoded`` column is replaced, and all other columns are preserved.
    """
    token_ids = col("token_ids")
    packed = dict(encoded_df.dtypes)["token_ids"] == "binary"
    if packed:
        token_ids = when(length(token_ids) % PACKED_ID.itemsize == 0, token_ids)

    @arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        if packed:
            data, sizes = from_binaries(column)
            decoded = vocabulary.decode(
                data.view(PACKED_ID), sizes // PACKED_ID.itemsize
            )
        else:
            decoded = vocabulary.decode(*from_lists(column))
        return pc.if_else(column.is_valid(), decoded, None)

    return encoded_df.withColumn("decoded", decode(token_ids))
