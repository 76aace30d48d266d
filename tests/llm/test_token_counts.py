import random

import numpy as np

from quoteloom.llm import token_counts
from quoteloom.llm.token_counts import apply_edits, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)

FRAGMENTS = [
    "'",
    "l",
    "r",
    "e",
    "'ll",
    " ",
    "  ",
    "\n",
    "ab",
    "é",
    "🙂",
    "12",
    ".",
    " the",
]


def create_edits_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, start int, end int, replacement string"
    )


def test_incremental_counts_match_reference_after_random_edits(
    spark, vocabulary, library_encoding, monkeypatch
):
    monkeypatch.setattr(token_counts, "LEAF_PIECES", 1)
    monkeypatch.setattr(token_counts, "MAX_LEAF_PIECES", 3)
    rng = random.Random(7)

    def generate_text(fragment_limit):
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))

    texts = [*EDGE_CASE_TEXTS, *(generate_text(60) for _ in range(1500))]
    counts_df = count_tokens(documents(spark, texts), vocabulary)
    texts = [text or "" for text in texts]
    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            max_end = len(text)
            for start in sorted(
                {rng.randint(0, max_end) for _ in range(rng.randrange(5))}
            )[::-1]:
                end = min(start + rng.choice([0, 1, 2, 30]), max_end)
                edits.append(
                    (doc_id, start, end, generate_text(rng.choice([2, 3, 20])))
                )
                texts[doc_id] = (
                    texts[doc_id][:start] + edits[-1][3] + texts[doc_id][end:]
                )
                max_end = start
        counts_df = apply_edits(counts_df, create_edits_df(spark, edits), vocabulary)
        for doc_id, row in collect_by_doc_id(counts_df).items():
            expected = len(library_encoding.encode_ordinary(texts[doc_id]))
            nodes = np.reshape(row.tree, (-1, 2))
            assert (row.text, row.n_tokens, nodes[1, 0]) == (
                texts[doc_id],
                expected,
                len(row.text),
            )
            assert (nodes[1 : len(nodes) // 2] == nodes[2::2] + nodes[3::2]).all()


def test_editing_long_text_reencodes_only_small_span(
    spark, vocabulary, library_encoding
):
    text = " ".join(generate_words(random.Random(8), 200_000))
    counts_df = count_tokens(documents(spark, [text]), vocabulary)
    [row] = apply_edits(
        counts_df, create_edits_df(spark, [(0, 5000, 5003, "x y")]), vocabulary
    ).collect()
    assert row.tokens_before == len(library_encoding.encode_ordinary(text))
    assert row.n_tokens == len(
        library_encoding.encode_ordinary(f"{text[:5000]}x y{text[5003:]}")
    )
    assert 0 < row.chars_encoded < 600


def test_skips_invalid_edits(spark, vocabulary):
    rows = [(1, "one two three"), (1, "one two three"), (2, None), (None, "four")]
    valid_edits = [(1, 0, 3, "1"), (1, 0, 3, "1"), (1, 7, 13, None), (2, 0, 0, "new")]
    invalid_edits = [
        (1, 0, 4, "longer"),
        (1, 2, 5, "overlaps"),
        (1, 6, 5, "reversed"),
        (1, 4, 99, "past"),
    ]
    invalid_edits += [(1, -1, 0, "x"), (1, None, 5, "x"), (1, 5, None, "x")]
    invalid_edits += [(None, 0, 1, "no id"), (9, 0, 0, "unknown id")]
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    edited_df = apply_edits(
        counts_df, create_edits_df(spark, valid_edits + invalid_edits), vocabulary
    ).orderBy("doc_id")
    expected = [("four", 0), ("1 two", 2), ("1 two", 2), ("new", 1)]
    assert edited_df.select("text", "n_edits").collect() == expected


def test_empty_documents_or_edits(spark, vocabulary):
    for texts in ([], ["a b"]):
        counts_df = count_tokens(documents(spark, texts), vocabulary)
        edited_df = apply_edits(counts_df, create_edits_df(spark, []), vocabulary)
        assert edited_df.select("n_tokens", "chars_encoded").collect() == [
            (2, 0)
        ] * len(texts)
