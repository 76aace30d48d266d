"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected components in MapReduce and beyond", 2014. It
converges in a few iterations even for very long chains, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from quoteloom.operators.skew import salted_join
from quoteloom.storage.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    oriented_edges = input_edges.where(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("neighbour")
    )
    edges = materialize(oriented_edges.distinct(), "edges")
    step, next_step = _small_star, _large_star
    while not _is_star_forest(edges):
        edges = materialize(step(edges).distinct(), "edges")
        step, next_step = next_step, step
    return edges.withColumnRenamed("neighbour", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    minima = edges.groupBy(col("node").alias("neighbour")).agg(
        F.min("neighbour").alias("lowest")
    )
    joined = salted_join(edges, minima, "neighbour", "left")
    return joined.select("node", coalesce("lowest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    minima = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    is_min_neighbour = col("neighbour") == col("lowest")
    return salted_join(edges, minima, "node").select(
        when(is_min_neighbour, col("node")).otherwise(col("neighbour")).alias("node"),
        col("lowest").alias("neighbour"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("end", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.where((col("end") == 0) & (col("edges") > 1)).isEmpty()
