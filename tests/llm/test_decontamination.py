"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random

import pytest

from quoteloom.llm import decontamination
from quoteloom.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the big old straße and then meets {b}, who hands {c} a bag of "
    "{m} apples; how far has {d} gone after another {o} {again} of walking?"
)
ORIGINAL_VALUES = dict(
    a="Tom", b="Ann", c="Tom", d="Tom", n="3", m="12", o="3", unit="km", again="km"
)
SUBSTITUTED_VALUES = dict(
    a="Ute", b="Li", c="Ute", d="Ute", n="1.5", m="six", o="1.5", unit="ft", again="ft"
)
QUESTION = QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)
NUMERIC_TEXT = " ".join(map(str, range(20)))

CONTAMINATED_TEXTS = {
    "verbatim": f"before it {QUESTION} after it",
    "upper case": QUESTION.upper(),
    "lower case": QUESTION.lower(),
    "title case": QUESTION.title(),
    "other punctuation": QUESTION.replace(" ", " |\n"),
    "thirteen tokens": " ".join(QUESTION.split()[5:18]),
    "new parameters": QUESTION_TEMPLATE.format(**SUBSTITUTED_VALUES),
    "numbers that were equal by chance": QUESTION_TEMPLATE.format(
        **SUBSTITUTED_VALUES | {"o": "7"}
    ),
    "one name slipped": QUESTION_TEMPLATE.format(**ORIGINAL_VALUES | {"a": "Tim"}),
    "short item": "so what is the capital of Peru?",
    "same figures": NUMERIC_TEXT,
}
CLEAN_TEXTS = {
    "twelve tokens": " ".join(QUESTION.split()[5:17]),
    "one name became three": QUESTION_TEMPLATE.format(
        **SUBSTITUTED_VALUES | {"c": "Bo", "d": "Cy"}
    ),
    "two names became one": QUESTION_TEMPLATE.format(
        **SUBSTITUTED_VALUES | {"b": "Ute"}
    ),
    "one unit became two": QUESTION_TEMPLATE.format(
        **SUBSTITUTED_VALUES | {"again": "days"}
    ),
    "part of a short item": "what is the capital",
    "item too short to tell": "yes or no",
    "other figures": " ".join(map(str, range(50, 70))),
}


def benchmark(spark, *items):
    rows = [(*item, 0) for item in items]
    return spark.createDataFrame(rows, "item_id long, text string, key int")


@pytest.fixture(scope="module")
def found(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, "what is the capital of France"),
        (3, "yes or no"),
    ]
    items += [(None, NUMERIC_TEXT), (4, None), (5, "")]
    cases = CONTAMINATED_TEXTS | CLEAN_TEXTS
    leaks_df = find_leaks(
        documents(spark, [*cases.values(), *EDGE_CASE_TEXTS]), benchmark(spark, *items)
    )
    return [(list(cases)[row.doc_id], row) for row in leaks_df.collect()]


def test_reports_each_leak_once_without_false_positives(found):
    assert sorted(name for name, _ in found) == sorted(CONTAMINATED_TEXTS)


def test_reports_covered_and_changed_token_counts(found):
    leak_stats = {
        name: (row.item_id, row.item_tokens, row.covered, row.changed)
        for name, row in found
    }
    assert leak_stats["verbatim"] == leak_stats["upper case"] == (1, 32, 32, 0)
    assert leak_stats["new parameters"] == (1, 32, 32, 9)
    assert leak_stats["thirteen tokens"] == (1, 32, 13, 0)
    assert leak_stats["same figures"] == (None, 20, 20, 0)


def test_detects_heavily_parameterized_questions_with_substituted_values(spark):
    other_numbers = CLEAN_TEXTS["other figures"]
    items = [
        (1, "Tom has 3 kg and Ann has 5 kg. What is the total?"),
        (2, "Tom ran 3 km, Ann ran 5 km, Bob ran 4 km, Joe ran 9 km."),
        (3, "What is 2 plus 3?"),
        (None, f"find the mean of {NUMERIC_TEXT}"),
    ]
    texts = [
        "Sam has 7 kg and Eva has 2 kg. What is the total?",
        "so Sam ran 1 ft, Eva ran 2 ft, Li ran 6 ft, Ute ran 8 ft.",
        "What is 7 plus 9?",
        f"now find the mean of {other_numbers}",
        "Sam has 7 kg and Sam has 2 kg. What is the total?",
        "This is 7 plus 9.",
        f"a list of {other_numbers}",
        f"0 1 2 3 4 5 6 7 {other_numbers}",
    ]
    leaks = find_leaks(documents(spark, texts), benchmark(spark, *items)).collect()
    assert sorted(map(tuple, leaks)) == [
        (0, 1, 13, 13, 4),
        (1, 2, 16, 16, 12),
        (2, 3, 5, 5, 2),
        (3, None, 24, 24, 20),
    ]


def test_handles_frequent_leak_long_text_and_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SIEVE_CELLS", 1)
    rng = random.Random(4)
    contaminated = [
        f"{' '.join(generate_words(rng, length))} {QUESTION}"
        for length in [200_000, *[5] * 1200]
    ]
    input_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            " ".join(generate_words(rng, 500)),
            *contaminated,
            (None, QUESTION),
        ],
    )
    clean_df = drop_contaminated(input_df, benchmark(spark, (1, QUESTION)))
    assert clean_df.columns == input_df.columns
    assert {row.doc_id for row in clean_df.collect()} == {
        None,
        *range(len(EDGE_CASE_TEXTS) + 1),
    }


def test_empty_tables(spark):
    assert find_leaks(documents(spark, [QUESTION]), benchmark(spark)).collect() == []
    assert (
        find_leaks(documents(spark, []), benchmark(spark, (1, QUESTION))).collect()
        == []
    )
