import random
from fractions import Fraction

import pytest

from quoteloom.llm import line_dedup
from quoteloom.llm.line_dedup import find_duplicate_lines, remove_duplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    mutate_words,
    generate_words,
    words,
)


def brute_force_line_dedup(texts, similarity):
    seen, removed = set(), set()
    for doc_id, text in enumerate(texts):
        for line_number, line in enumerate((text or "").split("\n")):
            if word_set := frozenset(words(line)):
                if any(
                    Fraction(len(word_set & other), len(word_set | other)) >= similarity
                    for other in seen
                ):
                    removed.add((doc_id, line_number))
                seen.add(word_set)
    return removed


def generate_near_duplicate_texts(seed, num_lines=900):
    rng = random.Random(seed)
    base_lines = [
        generate_words(rng, rng.choice([1, 2, 4, 5, 9, 10, 30, 60, 400]))
        for _ in range(40)
    ]
    base_lines += [base_lines[0] + generate_words(rng, 25)] * 20
    lines = [
        " ".join(mutate_words(rng, rng.choice(base_lines), rng.randrange(7)))
        for _ in range(num_lines)
    ]
    lines += [
        " ".join(generate_words(rng, rng.randrange(9), vocabulary=12))
        for _ in range(num_lines // 3)
    ]
    rng.shuffle(lines)
    return [
        "\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)
    ] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize("similarity", ["0.8", "0.5"])
def test_matches_brute_force(spark, similarity):
    texts = generate_near_duplicate_texts(similarity)
    duplicates = find_duplicate_lines(
        documents(spark, texts), float(similarity)
    ).collect()
    assert sorted(map(tuple, duplicates)) == sorted(
        brute_force_line_dedup(texts, Fraction(similarity))
    )


def test_splitting_hot_keys_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_WORD_COUNT", 40)
    monkeypatch.setattr(line_dedup, "SLICE_ENTRIES", 4)
    monkeypatch.setattr(line_dedup, "EFFORT_GROWTH", 8)
    texts = generate_near_duplicate_texts("hot")
    duplicates = find_duplicate_lines(documents(spark, texts)).collect()
    assert set(map(tuple, duplicates)) == brute_force_line_dedup(texts, Fraction("0.8"))


def test_keeps_first_occurrence_and_preserves_edge_case_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(60_000))
    rows = [
        (-5, "a b c d\n\nkept"),
        (2, "D C B A e\n\na b c x\nKEPT\nnew\nnew"),
        (3, "a b c d"),
        (4, None),
        (5, ""),
        (None, "a b c d"),
        (6, "twice\nkept"),
        (6, "twice\nkept"),
        (7, long_line),
        (2**62, f"start\n{long_line} more"),
    ]
    input_df = documents(spark, rows)
    result_df = remove_duplicate_lines(input_df)
    assert result_df.columns == [*input_df.columns, "removed_lines"]
    assert result_df.count() == len(rows)
    actual = {
        doc_id: (row.text, row.removed_lines)
        for doc_id, row in collect_by_doc_id(result_df).items()
    }
    assert actual == {
        -5: ("a b c d\n\nkept", []),
        2: ("\na b c x\nnew", [0, 3, 5]),
        3: ("", [0]),
        4: (None, []),
        5: ("", []),
        None: ("a b c d", []),
        6: ("twice", [1]),
        7: (long_line, []),
        2**62: ("start", [1]),
    }


def test_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
