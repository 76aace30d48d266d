import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quoteloom.llm import ngram_join, token_groups
from quoteloom.llm.jaccard import Threshold
from quoteloom.llm.ngram_join import drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    generate_words,
    words,
)


def brute_force_ngram_join(texts, width, similarity):
    shingle_sets = []
    for tokens in map(words, texts):
        starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})
    roots, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and Fraction(len(a & b), len(a | b)) >= similarity:
            degrees[i] += 1
            degrees[j] += 1
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), roots, degrees))


def generate_near_duplicate_texts(seed):
    rng = random.Random(seed)
    docs = [
        generate_words(rng, rng.choice([2, 3, 6, 12, 40, 150, 300])) for _ in range(40)
    ]
    for _ in range(200):
        docs.append(mutate_words(rng, rng.choice(docs), rng.randrange(4)))
    cluster_base = generate_words(rng, 160)
    docs += [mutate_words(rng, cluster_base, rng.randrange(6)) for _ in range(120)]
    docs += [cluster_base + generate_words(rng, rng.randrange(40)) for _ in range(30)]
    rng.shuffle(docs)
    return [" ".join(tokens) for tokens in docs] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    "width, similarity, group_members", [(3, "0.9", 256), (5, "0.8", 4), (1, "0.6", 16)]
)
def test_matches_brute_force(spark, monkeypatch, width, similarity, group_members):
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", group_members)
    texts = generate_near_duplicate_texts(width)
    actual = jaccard_join(documents(spark, texts), width, float(similarity)).collect()
    assert sorted(map(tuple, actual)) == brute_force_ngram_join(
        texts, width, Fraction(similarity)
    )


def test_salted_groups_count_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", 16)
    monkeypatch.setattr(ngram_join, "LANE_VISITORS", 2)
    texts = generate_near_duplicate_texts(3)
    actual = jaccard_join(documents(spark, texts), 3, 0.9).collect()
    assert sorted(map(tuple, actual)) == brute_force_ngram_join(
        texts, 3, Fraction("0.9")
    )


def test_prunes_groups_whose_union_cannot_match(spark):
    shingle_sets = {1: range(10), 2: range(1, 10), 3: range(5, 15), 4: range(100, 110)}
    rows = [(doc_id, list(shingles)) for doc_id, shingles in shingle_sets.items()]
    size = F.size("shingles").cast("long")
    df = spark.createDataFrame(rows, "doc_id long, shingles array<long>").withColumns(
        dict.fromkeys(["size", "reach", "shortest", "longest"], size)
        | {"group": col("doc_id"), "members": lit(1)}
    )
    assert token_groups.find_candidate_groups(df, Threshold.of(0.9)).collect() == [
        (1, 2)
    ]


def test_keeps_one_document_per_cluster_and_preserves_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(150_000))
    rows = [
        (-7, "a b c d e f g h"),
        (1, "A b c d e f g h i"),
        (2, "a b c d e f g h x y"),
        (None, "a b c d e f g h"),
        (3, None),
        (4, ""),
        (5, "p q r s t u v w"),
        (5, "p q r s t u v w"),
        (6, "o p q r s t u v w"),
        (7, long_text),
        (2**62, f"{long_text} more"),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        -7,
        2,
        3,
        4,
        5,
        5,
        7,
    ]


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "arguments", [{"width": 0}, {"similarity": 0}, {"similarity": 1.1}]
)
def test_rejects_invalid_parameters(spark, arguments):
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, []), **arguments)
