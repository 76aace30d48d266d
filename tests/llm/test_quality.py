import random

import numpy as np
import pytest

from quoteloom.llm import quality
from quoteloom.llm.boosting import BoostingParams, fit_forest
from quoteloom.llm.quality import (
    compute_document_statistics,
    drop_low_quality_documents,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def generate_mixed_quality_texts(count):
    """Generate clean text for odd IDs and noisy text (repeated words or symbols) for even IDs."""
    rng = random.Random(5)
    word_templates = ["{0} {0} {0}", "{0}", "{0}$$$", "{0}"]
    return [
        " ".join(
            map(
                word_templates[doc_id % 4].format,
                generate_words(rng, rng.randrange(20, 200)),
            )
        )
        for doc_id in range(count)
    ]


def test_vectorized_prediction_matches_per_tree_traversal():
    rows = np.random.default_rng(1).normal(size=(3000, 4))
    targets = (rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.2)
    forest = fit_forest(
        rows[:2000], targets[:2000].astype(float), BoostingParams(trees=20, depth=3)
    )
    scores = forest.probabilities(rows[2000:])
    assert ((scores > 0.5) == targets[2000:]).mean() > 0.97
    for row, score in zip(rows[2000:2050], scores):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_statistics_match_hand_computed_values(spark):
    rows_by_id = collect_by_doc_id(
        compute_document_statistics(
            documents(spark, ["Go go GO 12\n\nend!\nend!", None])
        )
    )
    stats_by_name = dict(zip(quality.STATISTICS, rows_by_id[0].statistics))
    expected = {
        "bytes": 22,
        "upper_case": 3 / 22,
        "words": 6,
        "longest_word": 4,
        "lines": 3,
    }
    expected |= {
        "commonest_word": 1 / 2,
        "stuttered_words": 1 / 2,
        "distinct_lines": 2 / 3,
    }
    assert {name: stats_by_name[name] for name in expected} == pytest.approx(expected)
    assert not any(rows_by_id[1].statistics)


def test_filters_held_out_documents_correctly(spark):
    input_df = documents(
        spark, [*generate_mixed_quality_texts(400), (None, "x$$$ y$$$")]
    )
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(200)),
        (0, 1),
        (1, None),
        (3, 7),
        (None, 0),
    ]
    filtered_df = drop_low_quality_documents(input_df, labels(spark, label_rows))
    assert filtered_df.columns == input_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {None, *range(1, 400, 2)}


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    samples = []

    def fit_forest_spy(rows, *args):
        samples.append(rows)
        return fit_forest(rows, *args)

    monkeypatch.setattr(quality, "fit_forest", fit_forest_spy)
    texts = [
        *generate_mixed_quality_texts(300),
        *EDGE_CASE_TEXTS,
        "long " * 400_000,
        (999, "twice"),
        (999, "twice"),
    ]
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    baseline, repartitioned = (
        sorted(
            score_quality(
                documents(spark, texts, partitions), labels_df, max_training_rows=50
            ).collect()
        )
        for partitions in (1, 7)
    )
    assert (
        baseline == repartitioned
        and len(baseline) == len(texts)
        and all(0 < row.score < 1 for row in baseline)
    )
    drop_low_quality_documents(documents(spark, texts), labels_df, max_training_rows=60)
    assert [len(sample) for sample in samples] == [50, 50, 60]


def test_empty_labels_or_documents(spark):
    input_df = documents(spark, EDGE_CASE_TEXTS)
    assert {
        row.score for row in score_quality(input_df, labels(spark, [])).collect()
    } == {0.5}
    assert drop_low_quality_documents(input_df, labels(spark, [])).count() == len(
        EDGE_CASE_TEXTS
    )
    assert score_quality(documents(spark, []), labels(spark, [(1, 1)])).collect() == []
