"""Principal directions of a large set of unit vectors, computed by subspace iteration."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql.functions import col

from quoteloom.operators.vectors import Vectors, in_blocks, unit_matrix
from quoteloom.session import register_module_by_value

register_module_by_value(__name__)

_TOLERANCE = 1e-5
_BASIS_SIZE = 128
# Partial results are split into this many chunks so that different tasks can sum them in parallel.
_NUM_CHUNKS = 64


def compute_top_eigenpairs(
    vectors: Vectors, k: int, basis_size: int = _BASIS_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues of the sum of outer products, and their eigenvectors.

    Each iteration multiplies a basis by that matrix on the executors; only the fixed-width basis is
    broadcast and collected. The matrix is positive semidefinite, so the residuals always converge
    to within tolerance. Eigenvectors are returned as columns, each signed so that its
    largest-magnitude entry is positive.
    """
    dimension = len(vectors.axis)
    subspace_dim = min(dimension, max(basis_size, 2 * k))
    product = np.random.default_rng(0).standard_normal((dimension, subspace_dim))
    while True:
        basis = np.linalg.qr(product)[0]
        product = _apply_outer_products(vectors, basis)
        eigvals, rotation = np.linalg.eigh(basis.T @ product)
        eigvals = eigvals[::-1][:k]
        rotation = rotation[:, ::-1][:, :k]
        eigvecs = basis @ rotation
        residuals = np.linalg.norm(product @ rotation - eigvecs * eigvals, axis=0)
        if residuals.max() <= _TOLERANCE * eigvals[0]:
            largest_entries = eigvecs[
                np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))
            ]
            return np.maximum(eigvals, 0.0), eigvecs * np.sign(largest_entries)


def _apply_outer_products(vectors: Vectors, basis: np.ndarray) -> np.ndarray:
    axis = vectors.axis
    broadcast_basis = vectors.rows.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_basis.value)
        for block in in_blocks(batches, axis):
            matrix, positions = unit_matrix(block, axis)
            product[positions] += matrix.T @ (matrix @ broadcast_basis.value[positions])
        for chunk_id, chunk in enumerate(np.array_split(product.ravel(), _NUM_CHUNKS)):
            if chunk.any():
                yield pa.record_batch({"number": [chunk_id], "piece": [chunk]})

    chunk_sums = (
        vectors.rows.mapInArrow(
            compute_partial_product, "number bigint, piece array<double>"
        )
        .groupBy("number")
        .agg(vector_to_array(Summarizer.sum(array_to_vector(col("piece")))))
        .toArrow()
    )
    chunks = np.array_split(np.zeros(basis.size), _NUM_CHUNKS)
    for chunk_id, chunk in zip(*chunk_sums.columns, strict=True):
        chunks[chunk_id.as_py()] = chunk.values.to_numpy()
    broadcast_basis.unpersist()
    return np.concatenate(chunks).reshape(basis.shape)
