import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from quoteloom.llm import blocks
from quoteloom.llm.context_tree import code_lengths
from quoteloom.llm.word_baseline import word_baseline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    words,
)


def get_bit_contexts(text, depth):
    """Yield ``(prefix, context, bit)`` for each bit of the encoded text.

    The prefix holds the earlier bits of the same byte. The context holds the preceding
    ``depth`` bytes, most recent first.
    """
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], bits[bit_index]


def weighted_probability(events):
    """Compute the context-tree weighting probability from its definition, using exact fractions."""
    estimate, bit_counts = Fraction(1), Counter()
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return estimate
    return (estimate + math.prod(map(weighted_probability, children.values()))) / 2


@pytest.mark.parametrize("depth", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, depth):
    training_texts = ["abab abab", "Abba ab", "abab abab", "é", None]
    texts = [*training_texts, "abab ba", "zé", ""]
    trees = defaultdict(list)
    for text in training_texts:
        for prefix, *event in get_bit_contexts(text, depth):
            trees[prefix].append(event)
    rows_by_id = collect_by_doc_id(
        code_lengths(
            documents(spark, texts), col("doc_id") < len(training_texts), depth
        )
    )
    for doc_id, text in enumerate(texts):
        probabilities = [
            weighted_probability([*trees[prefix], event])
            / weighted_probability(trees[prefix])
            for prefix, *event in get_bit_contexts(text, depth)
        ]
        assert rows_by_id[doc_id].n_bytes == len(probabilities) / 8
        assert rows_by_id[doc_id].bits == pytest.approx(
            -sum(map(math.log2, probabilities)), rel=1e-8
        )


def test_held_out_text_compresses_better_than_shuffled_text(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100_000)
    rng = random.Random(1)
    held_out = " ".join(generate_words(rng, 300))
    shuffled = "".join(rng.sample(held_out, len(held_out)))
    texts = [
        held_out,
        shuffled,
        " ".join(generate_words(rng, 450_000)),
        *EDGE_CASE_TEXTS,
        (None, held_out),
    ]
    rows_by_id = collect_by_doc_id(
        code_lengths(documents(spark, texts), col("doc_id") > 1)
    )
    assert rows_by_id[0].bits_per_byte < 2 < 4 < rows_by_id[1].bits_per_byte
    assert rows_by_id[None].bits == pytest.approx(rows_by_id[0].bits)
    assert rows_by_id[2].n_bytes == len(texts[2]) + 1


def test_untrained_model_uses_eight_bits_per_byte(spark):
    result_df = code_lengths(
        documents(spark, [(1, "abc"), (1, "abc"), (2, None)]), lit(False)
    )
    assert sorted(row.bits for row in result_df.collect()) == pytest.approx([8, 32, 32])


def test_word_baseline_matches_smoothed_unigram_counts(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(generate_words(rng, 50)).title() for _ in range(30)),
    ]
    tokenized_docs = [[*words(text), None] for text in texts]
    counts = Counter(token for tokens in tokenized_docs[::2] for token in tokens)
    rows_by_id = collect_by_doc_id(
        word_baseline(documents(spark, texts), col("doc_id") % 2 == 0)
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, tokens in enumerate(tokenized_docs):
        score = sum(math.log10((counts[token] + 0.1) / denominator) for token in tokens)
        num_known = sum(token in counts for token in tokens)
        assert rows_by_id[doc_id] == (
            doc_id,
            len(tokens),
            num_known,
            counts.total(),
            pytest.approx(score),
        )


@pytest.mark.parametrize("operator", [code_lengths, word_baseline])
def test_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []
