"""Approximate nearest neighbours by greedy search of a neighbour graph."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from quoteloom.llm.neighbour_graph import (
    NeighbourGraph,
    to_padded_matrix,
    select_top_edges,
    rescale_rows,
    select_valid_vectors,
)
from quoteloom.llm.ragged import (
    find_equal_key_runs,
    from_lists,
    lengths_to_segment_ids,
    slice_by_weight,
    concat_ranges,
)
from quoteloom.llm.steps import parse_arrow_schema

BEAM_WIDTH = 128
BLOCK_QUERIES = 8192

_QUERY_BATCH_SIZE = 64
_EXPANSION_BATCH_SIZE = 8
_COMPONENT_BATCH_SIZE = 1 << 17
_SEARCH_RESULT_SCHEMA = "query_id long, first_id long, score double"


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam: int = BEAM_WIDTH
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    ``queries`` must have ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and ``score``, and excludes each query's own id. The score is
    the double-precision cosine similarity of the original vectors, with ties broken by smallest id.
    Shorter vectors are zero-padded. A wider ``beam`` improves recall at a higher cost.

    On both sides, rows are dropped if their id is null, or their vector is null, zero or has a null
    or non-finite component. Duplicate ids count once, with their best score. A query with fewer
    than ``k`` candidates returns all of them.
    """
    if k < 1:
        raise ValueError(f"A search needs at least one neighbour, not {k}.")
    arrow_schema = parse_arrow_schema(_SEARCH_RESULT_SCHEMA)

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not nodes.num_rows or not query_block.num_rows:
            return arrow_schema.empty_table()
        values, lengths = from_lists(query_block["vector"].combine_chunks())
        shard = _GraphShard(nodes.sort_by("node"), lengths.max())
        query_vectors = rescale_rows(
            to_padded_matrix(values, lengths, shard.vectors.shape[1])
        )
        batches = np.split(
            query_vectors,
            range(_QUERY_BATCH_SIZE, len(query_vectors), _QUERY_BATCH_SIZE),
        )
        results = [shard.nearest(batch, k + 1, max(beam, k + 1)) for batch in batches]
        ids, scores = map(np.concatenate, zip(*results))
        query_ids = np.repeat(query_block["vec_id"].to_numpy(), ids.shape[1])
        return pa.table([query_ids, ids.ravel(), scores.ravel()], schema=arrow_schema)

    valid_queries = select_valid_vectors(queries)
    num_blocks = max(math.ceil(valid_queries.count() / BLOCK_QUERIES), 1)
    block_ids, shard_ids = (
        explode(sequence(lit(0).cast("long"), lit(count - 1)))
        for count in (num_blocks, graph.shards)
    )
    valid_queries = valid_queries.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks))
    )
    grouped_queries = valid_queries.withColumn("shard", shard_ids).groupBy(
        "shard", "block"
    )
    grouped_nodes = graph.nodes.withColumn("block", block_ids).groupBy("shard", "block")
    shard_results = grouped_nodes.cogroup(grouped_queries).applyInArrow(
        search_shard, _SEARCH_RESULT_SCHEMA
    )

    nearest = _select_top_k(shard_results, "first_id", k + 1).join(
        _get_smallest_duplicate_ids(graph.vectors, k + 1), "first_id"
    )
    non_self_matches = nearest.where(col("vec_id") != col("query_id")).groupBy(
        "query_id", "vec_id"
    )
    ranked = _select_top_k(
        non_self_matches.agg(F.max("score").alias("score")), "vec_id", k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _select_top_k(candidates: DataFrame, id_column: str, count: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), id_column)
    ranked = candidates.withColumn("rank", row_number().over(score_window))
    return ranked.where(col("rank") <= count)


def _get_smallest_duplicate_ids(vectors: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` smallest ids per distinct vector, with the minimum as ``first_id``."""
    vector_window = Window.partitionBy("vector").orderBy("vec_id")
    # Spark also applies this limit before the shuffle, so no task receives a full duplicate group.
    smallest_ids = vectors.withColumn("copy", dense_rank().over(vector_window)).where(
        col("copy") <= count
    )
    return smallest_ids.select(
        "vec_id", F.min("vec_id").over(vector_window).alias("first_id")
    )


class _GraphShard:
    """An in-memory graph shard with both forward and reverse edges."""

    def __init__(self, nodes: pa.Table, width: int):
        self.ids = nodes["vec_id"].to_numpy()
        self.vectors = rescale_rows(
            to_padded_matrix(*from_lists(nodes["vector"].combine_chunks()), width)
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        neighbours, out_degrees = from_lists(nodes["neighbours"].combine_chunks())
        similarities, _ = from_lists(nodes["similarities"].combine_chunks())
        sources = lengths_to_segment_ids(out_degrees)
        targets = neighbours & 0xFFFFFFFF
        degree = out_degrees.max()
        reverse_sources, in_degrees, reverse_targets, _ = select_top_edges(
            targets, sources, similarities, degree
        )
        # Unused slots point to the next node (in random order), which connects all clusters.
        ring = np.roll(np.arange(len(out_degrees)), -1)
        self.edges = np.repeat(ring[:, None], 2 * degree + 1, axis=1)
        self.edges[sources, concat_ranges(0, out_degrees)] = targets
        self.edges[
            np.repeat(reverse_sources, in_degrees), concat_ranges(degree, in_degrees)
        ] = reverse_targets

    def nearest(
        self, queries: np.ndarray, count: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` ids and scores per query using beam search.

        The best nodes are expanded first, until the beam has no unexpanded nodes.
        """
        beam = min(beam, len(self.ids))
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(self.ids)), bool)
        entry_points = np.repeat(rows, beam), np.tile(np.arange(beam), len(queries))
        nodes, scores = self._visit(queries, visited, *entry_points)
        unexpanded = np.ones_like(nodes, bool)
        while unexpanded.any():
            to_expand = unexpanded & (
                unexpanded.cumsum(axis=1) <= _EXPANSION_BATCH_SIZE
            )
            query_idx = np.repeat(np.nonzero(to_expand)[0], self.edges.shape[1])
            new_nodes, new_scores = self._visit(
                queries, visited, query_idx, self.edges[nodes[to_expand]].ravel()
            )
            nodes = np.hstack([nodes, new_nodes])
            scores = np.hstack([scores, new_scores])
            unexpanded = np.hstack(
                [unexpanded & ~to_expand, np.ones_like(new_nodes, bool)]
            )
            best = np.argsort(-scores, axis=1)[:, :beam]
            nodes = nodes[rows, best]
            scores = scores[rows, best]
            unexpanded = unexpanded[rows, best]
        best = np.lexsort((self.ids[nodes], -scores))[:, :count]
        return self.ids[nodes[rows, best]], scores[rows, best]

    def _visit(
        self,
        queries: np.ndarray,
        visited: np.ndarray,
        query_idx: np.ndarray,
        nodes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mark unvisited nodes as visited; return them and their scores, one padded row per query."""
        pair_keys = np.sort(
            (query_idx * len(self.ids) + nodes)[~visited[query_idx, nodes]]
        )
        query_idx, nodes = np.divmod(
            pair_keys[find_equal_key_runs(pair_keys)[0]], len(self.ids)
        )
        visited[query_idx, nodes] = True
        cosines = np.empty(len(nodes))
        for chunk in slice_by_weight(
            np.full(len(nodes), queries.shape[1]), _COMPONENT_BATCH_SIZE
        ):
            cosines[chunk] = np.einsum(
                "ij,ij->i", queries[query_idx[chunk]], self.vectors[nodes[chunk]]
            )
        cosines /= np.linalg.norm(queries, axis=1)[query_idx] * self.norms[nodes]
        counts = np.bincount(query_idx, minlength=len(queries))
        new_nodes = np.zeros((len(queries), counts.max()), np.int64)
        scores = np.full(new_nodes.shape, -np.inf)
        (
            new_nodes[query_idx, concat_ranges(0, counts)],
            scores[query_idx, concat_ranges(0, counts)],
        ) = (nodes, cosines)
        return new_nodes, scores
