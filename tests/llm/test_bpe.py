import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.bpe import decode_documents, encode_documents
from quoteloom.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@settings(deadline=None)
@given(st.lists(st.text("aaabnst' \n\x1c\x85 é漢1²🙂.́", max_size=80), min_size=1))
def test_token_ids_match_reference_library(vocabulary, library_encoding, texts):
    ids, _ = vocabulary.encode(vocabulary.split(texts)[0])
    assert ids.tolist() == [
        token_id
        for text in texts
        for token_id in library_encoding.encode_ordinary(text)
    ]


@pytest.mark.parametrize("peers", [1, 20], ids=["alone", "together"])
def test_merges_leftmost_lowest_rank_pair_first(peers):
    small_vocabulary = Vocabulary(
        BYTE_VOCABULARY | {b"aa": 256, b"ab": 257, b"aaaa": 258}
    )
    ids, counts = small_vocabulary.encode(
        pa.array([f"aaaaaaab{chr(65 + i)}" for i in range(peers)])
    )
    assert ids[: counts[0]].tolist() == [258, 256, 257, 65]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip(spark, vocabulary, library_encoding, packed):
    rng = random.Random(6)
    long_texts = [
        " ".join(generate_words(rng, 200_000)),
        "".join(generate_words(rng, 8000)),
        "a" * 30_001,
        " " * 999,
    ]
    texts = [*EDGE_CASE_TEXTS, "I'll say <|endoftext|>  \n x", *long_texts]
    encoded_df = encode_documents(documents(spark, texts), vocabulary, packed)
    rows_by_id = collect_by_doc_id(decode_documents(encoded_df, vocabulary))
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        expected = library_encoding.encode_ordinary(text or "")
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert (row.n_tokens, ids, row.decoded) == (
            len(expected),
            expected,
            (text or "").encode(),
        )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    array_rows = [(None,), ([-1],), ([5, 10**6],), ([5, None],), ([],)]
    packed_rows = [(None,), (b"\1\0\0",), (b"\xff" * 4,), (b"",)]
    for rows, data_type in ((array_rows, "array<int>"), (packed_rows, "binary")):
        df = spark.createDataFrame(rows, f"token_ids {data_type}").coalesce(1)
        decoded = [row.decoded for row in decode_documents(df, vocabulary).collect()]
        assert decoded == [None] * (len(rows) - 1) + [b""]


def test_handles_duplicate_rows_and_empty_input(spark, vocabulary):
    duplicate_rows = encode_documents(
        documents(spark, [(None, "a")] * 2), vocabulary
    ).collect()
    assert [(row.doc_id, row.n_tokens) for row in duplicate_rows] == [(None, 1)] * 2
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})
