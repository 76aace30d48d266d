"""Build a nearest-neighbour graph of vectors by NN-descent.

The method is from Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for
generic similarity measures", 2011. Every node starts with random neighbours. In each round, a join
collects the forward and reverse neighbours of each *pivot* node. These are neighbours of each
other's neighbours, so they are compared pairwise, and every node keeps its best candidates.

Nodes are hash-partitioned into shards of bounded size, and initial neighbours are sampled within
each shard. A single task can therefore search a shard, and recall does not degrade as the table
grows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    inline,
    lit,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)

from quoteloom.llm.ragged import (
    find_equal_key_runs,
    from_binaries,
    from_lists,
    lengths_to_segment_ids,
    concat_ranges,
    to_binaries,
    to_lists,
)
from quoteloom.llm.steps import map_batches, map_groups, materialize_and_release_shuffle

DEGREE = 20
ROUNDS = 4
SHARD_NODES = 8192
MIN_SHARDS = 4

_BLOCK_NODES = 64
_ADJACENCY_SCHEMA = "node long, neighbours array<long>, similarities array<float>"


@dataclass(frozen=True)
class NeighbourGraph:
    """The valid ``vectors``, and one node per distinct vector, keyed by its smallest ``vec_id``.

    A node id packs the shard into the high bits and the zero-based position within that shard into
    the low 32 bits.
    """

    vectors: DataFrame
    nodes: DataFrame
    shards: int


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a valid ``embedding``.

    A valid embedding is non-zero and has no null or non-finite components.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return df.where(is_valid).select(col("vec_id").cast("long"), vector.alias("vector"))


def build_graph(
    df: DataFrame,
    degree: int = DEGREE,
    rounds: int = ROUNDS,
    shard_nodes: int = SHARD_NODES,
) -> NeighbourGraph:
    """Build a cosine similarity graph over the output of `select_valid_vectors`.

    Duplicate vectors share one node to avoid hot keys.
    """
    vectors = select_valid_vectors(df)
    num_shards = max(math.ceil(vectors.count() / shard_nodes), MIN_SHARDS)
    distinct_vectors = vectors.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    sharded = distinct_vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards))
    )
    shard_window = Window.partitionBy("shard")
    position = row_number().over(shard_window.orderBy(xxhash64("vec_id"))) - 1
    shard_offset = shiftleft("shard", 32)
    node_columns = {
        "node": shard_offset + position,
        "peers": count("*").over(shard_window),
    }
    nodes = materialize_and_release_shuffle(sharded.withColumns(node_columns), "nodes")
    schema = "node long, direction binary"
    unit_vectors = materialize_and_release_shuffle(
        map_batches(nodes.select("node", "vector"), _normalise_vectors, schema), "units"
    )

    random_neighbours = [
        shard_offset + pmod(xxhash64("node", lit(i)), "peers") for i in range(degree)
    ]
    initial_similarities = array_repeat(lit(-math.inf).cast("float"), degree)
    adjacency = nodes.select(
        "node",
        array(*random_neighbours).alias("neighbours"),
        initial_similarities.alias("similarities"),
    )
    for _ in range(rounds):
        adjacency = materialize_and_release_shuffle(
            _run_nn_descent_round(adjacency, unit_vectors, degree), "neighbours"
        )
    graph = nodes.join(adjacency, "node", "left")
    columns = "shard", "node", "vec_id", "vector", "neighbours", "similarities"
    return NeighbourGraph(vectors, graph.select(*columns), num_shards)


def to_padded_matrix(
    values: np.ndarray, lengths: np.ndarray, width: int = 0
) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix with at least ``width`` columns."""
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to keep its squared norm finite. Cosines are unchanged."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def select_top_edges(
    nodes: np.ndarray, neighbours: np.ndarray, similarities: np.ndarray, degree: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate edges and keep the ``degree`` most similar per node.

    Return the nodes, their edge counts, and the flattened neighbours and similarities.
    """
    order = np.lexsort((neighbours, nodes))
    starts, _ = find_equal_key_runs(nodes[order], neighbours[order])
    similarities = np.maximum.reduceat(similarities[order], starts)
    nodes = nodes[order[starts]]
    neighbours = neighbours[order[starts]]
    starts, counts = find_equal_key_runs(nodes)
    counts = np.minimum(counts, degree)
    top_idx = np.lexsort((-similarities, nodes))[concat_ranges(starts, counts)]
    return nodes[starts], counts, neighbours[top_idx], similarities[top_idx]


def _normalise_vectors(batch: pa.RecordBatch) -> list:
    """Return half-precision unit vectors, which suffice to select edges and halve shuffle size."""
    matrix = rescale_rows(to_padded_matrix(*from_lists(batch["vector"])))
    unit_vectors = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(
        np.float16
    )
    return [
        batch["node"],
        to_binaries(
            unit_vectors.ravel(), np.full(len(unit_vectors), unit_vectors.shape[1])
        ),
    ]


def _run_nn_descent_round(
    adjacency: DataFrame, unit_vectors: DataFrame, degree: int
) -> DataFrame:
    """Run one NN-descent round and return the updated adjacency lists.

    Each pivot is limited to ``degree`` neighbours in each direction, so hubs do not cause skew.
    """

    def build_adjacency_lists(
        nodes: np.ndarray, neighbours: np.ndarray, similarities: np.ndarray
    ) -> list:
        nodes, counts, *edges = select_top_edges(
            nodes, neighbours, similarities, degree
        )
        return [nodes, *(to_lists(column, counts) for column in edges)]

    def merge_candidates(candidates: pa.RecordBatch) -> list:
        neighbours, counts = from_lists(candidates["neighbours"])
        nodes = np.repeat(candidates["node"].to_numpy(), counts)
        return build_adjacency_lists(
            nodes, neighbours, from_lists(candidates["similarities"])[0]
        )

    edges = adjacency.select("node", inline(arrays_zip("neighbours", "similarities")))
    similarity_window = Window.partitionBy("neighbours").orderBy(
        desc("similarities"), "node"
    )
    in_edges = edges.withColumn("rank", row_number().over(similarity_window)).where(
        col("rank") <= degree
    )
    out_edges = adjacency.select(
        "node", explode(array_append("neighbours", col("node")))
    )
    pairs = in_edges.select("neighbours", "node").union(out_edges).toDF("pivot", "node")
    min_similarity = coalesce(get("similarities", degree - 1), lit(-math.inf)).alias(
        "worst"
    )
    neighbourhoods = pairs.join(unit_vectors, "node").join(
        adjacency.select("node", min_similarity), "node"
    )
    by_pivot = neighbourhoods.withColumn(
        "block", col("pivot").bitwiseAND(-_BLOCK_NODES)
    )
    candidates = map_groups(
        by_pivot.groupBy("block"),
        lambda batch: build_adjacency_lists(*_find_candidate_edges(batch)),
        _ADJACENCY_SCHEMA,
    )
    by_node = candidates.withColumn("block", col("node").bitwiseAND(-_BLOCK_NODES))
    return map_groups(by_node.groupBy("block"), merge_candidates, _ADJACENCY_SCHEMA)


def _find_candidate_edges(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each pivot's nodes pairwise; return edges at least as similar as a node's worst."""
    pivots = batch["pivot"].to_numpy()
    nodes = batch["node"].to_numpy()
    order = np.lexsort((nodes, pivots))
    batch = batch.take(order[find_equal_key_runs(pivots[order], nodes[order])[0]])
    _, counts = find_equal_key_runs(batch["pivot"].to_numpy())
    data, sizes = from_binaries(batch["direction"])
    unit_vectors = to_padded_matrix(data.view(np.float16), sizes // 2).astype(
        np.float32
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)

    row_idx = np.full((len(counts), counts.max()), -1)
    row_idx[lengths_to_segment_ids(counts), concat_ranges(0, counts)] = np.arange(
        len(unit_vectors)
    )
    vectors_by_pivot = unit_vectors[row_idx]
    similarities = vectors_by_pivot @ vectors_by_pivot.transpose(0, 2, 1)
    # The tolerance keeps a node's current worst edge from being dropped by rounding error.
    is_candidate = similarities >= batch["worst"].to_numpy()[row_idx][:, :, None] - 1e-5
    is_filled = row_idx >= 0
    is_candidate &= (
        is_filled[:, :, None]
        & is_filled[:, None, :]
        & ~np.eye(row_idx.shape[1], dtype=bool)
    )
    pivot_idx, source_idx, target_idx = np.nonzero(is_candidate)
    nodes = batch["node"].to_numpy()
    return (
        nodes[row_idx[pivot_idx, source_idx]],
        nodes[row_idx[pivot_idx, target_idx]],
        similarities[is_candidate],
    )
