import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from quoteloom.llm import graph_search
from quoteloom.llm.graph_search import search_graph
from quoteloom.llm.neighbour_graph import build_graph

SCHEMA = "vec_id long, embedding array<double>"


def embeddings(spark, matrix):
    pdf = pd.DataFrame({"vec_id": range(len(matrix)), "embedding": matrix.tolist()})
    return spark.createDataFrame(pdf, SCHEMA)


def compute_cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(matrix))


def test_recall_against_brute_force_with_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "BLOCK_QUERIES", 50)
    matrix = np.random.default_rng(1).normal(size=(4500, 32))
    matrix[::3] = matrix[0] + 0.05 * matrix[::3]
    df = embeddings(spark, matrix)
    result_pdf = search_graph(
        build_graph(df), df.where("vec_id % 50 = 0"), k=5, beam=32
    ).toPandas()
    exact_scores = compute_cosine_similarities(matrix)
    assert result_pdf.score.tolist() == pytest.approx(
        exact_scores[result_pdf.query_id, result_pdf.vec_id], abs=1e-12
    )
    assert len(result_pdf) == 90 * 5
    assert (
        result_pdf.score >= np.sort(exact_scores[result_pdf.query_id])[:, -5] - 1e-12
    ).mean() >= 0.9


def test_nn_descent_finds_most_true_neighbours(spark):
    matrix = np.random.default_rng(2).normal(size=(2000, 6))
    nodes_pdf = build_graph(embeddings(spark, matrix), degree=10).nodes.toPandas()
    vec_id_by_node = dict(zip(nodes_pdf.node, nodes_pdf.vec_id))
    exact_scores = compute_cosine_similarities(matrix)
    num_correct = 0
    for _, shard in nodes_pdf.groupby("shard"):
        for vec_id, neighbours in zip(shard.vec_id, shard.neighbours):
            tenth_best_score = np.sort(exact_scores[vec_id, shard.vec_id])[-10]
            num_correct += sum(
                exact_scores[vec_id, vec_id_by_node[node]] >= tenth_best_score
                for node in neighbours
            )
    assert len(nodes_pdf) == len(matrix) and num_correct >= 0.9 * 10 * len(matrix)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [1e300, 0.0]),
        (4, [0.0, 1.0]),
        (4, [0.0, 1.0]),
        (3, [-2.0]),
    ]
    duplicates = [(vec_id, [1.0, 1.0]) for vec_id in range(100, 400)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_rows,
        *duplicates,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"vector": lit(1), "shard": lit(2)}
    )
    queries_df = df.where("vec_id < 20 OR vec_id IN (101, 399) OR vec_id IS NULL")
    result_pdf = (
        search_graph(build_graph(df), queries_df, k=3).orderBy("rank").toPandas()
    )
    assert result_pdf.groupby("query_id").vec_id.agg(list).to_dict() == {
        0: [9, 100, 101],
        3: [4, 100, 101],
        4: [100, 101, 102],
        9: [0, 100, 101],
        101: [100, 102, 103],
        399: [100, 101, 102],
    }


@pytest.mark.parametrize(
    "count, expected", [(0, []), (2, [(0, 1, 1, 0.0), (1, 1, 0, 0.0)])]
)
def test_fewer_than_k_candidates(spark, count, expected):
    df = spark.createDataFrame(list(enumerate(np.eye(count).tolist())), SCHEMA)
    assert sorted(search_graph(build_graph(df), df, k=5).collect()) == expected
