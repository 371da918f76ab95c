"""Truncated SVD of TF-IDF rows.

The SVD runs MLlib's distributed ARPACK solver (``RowMatrix.computeSVD``):
each iteration multiplies by A^T A in one pass over the rows, and only the
vocabulary x d right singular vectors reach the driver.  Coordinates are
A V, computed by joining the rows' terms to the singular vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Basis tables (terms x dimensions) up to this many cells are broadcast; larger ones are shuffle-joined.
BASIS_BROADCAST_CELLS = 4_000_000


def _project(cells: DataFrame, docs: DataFrame, basis: np.ndarray) -> DataFrame:
    d = basis.shape[1]
    used = np.flatnonzero(basis.any(axis=1))
    rows = [(int(i), basis[i].tolist()) for i in used]
    table = cells.sparkSession.createDataFrame(rows, "term_id int, v array<double>")
    side = F.broadcast(table) if len(rows) * d <= BASIS_BROADCAST_CELLS else table
    moved = cells.join(side, "term_id")
    sums = [F.sum(F.get("v", j) * F.col("value")) for j in range(d)]
    summed = moved.groupBy("doc_id").agg(F.array(*sums).alias("coords"))
    zero = F.array(*[F.lit(0.0)] * d)
    return docs.select("doc_id").join(summed, "doc_id", "left").select("doc_id", F.coalesce("coords", zero).alias("coords"))


def right_singular_vectors(vectors: DataFrame, d: int) -> tuple[np.ndarray, np.ndarray]:
    """(singular values, vocabulary x d right singular vectors), signs fixed so
    each vector's largest-magnitude entry is positive."""
    rows = MLUtils.convertVectorColumnsFromML(vectors.select("features"), "features").cache()  # read by every iteration
    matrix = RowMatrix(rows)
    svd = matrix.computeSVD(min(d, matrix.numCols()), computeU=False)
    rows.unpersist()
    v = np.array(svd.V.toArray(), copy=True)
    s = np.array(svd.s.toArray(), copy=True)
    for j in range(v.shape[1]):
        i = int(np.argmax(np.abs(v[:, j])))
        if v[i, j] < 0:
            v[:, j] = -v[:, j]
    if v.shape[1] < d:
        v = np.hstack([v, np.zeros((v.shape[0], d - v.shape[1]))])
        s = np.concatenate([s, np.zeros(d - len(s))])
    return s, v


def truncated_svd(cells: DataFrame, vectors: DataFrame, d: int = 10) -> DataFrame:
    """``(doc_id, coords)``: rows of U S for the ``d`` leading singular values.

    ``vectors`` ``(doc_id, features)`` and ``cells`` ``(doc_id, term_id, value)`` hold the same matrix.
    """
    _, v = right_singular_vectors(vectors, d)
    return _project(cells, vectors, v)
