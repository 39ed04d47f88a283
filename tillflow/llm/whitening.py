"""Whiten vectors: project them on the main directions of their spread, each scaled to unit variance.

The covariance is summed up by all tasks. Its eigenvectors are first computed
in single precision and then corrected by rounds of matrix products in the
highest precision at hand, each of which squares the error. Eigenvalues that
are too close to be told apart in a round are solved for among themselves.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.tiles import is_usable
from tillflow.session import materialize, new_run_folder

ROWS_AT_ONCE = 4096
CORRECTIONS = 8
CLOSE = 1e-6  # of the matrix's norm

SUMS = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("column", T.IntegerType()), T.StructField("total", T.DoubleType())])
PROJECTED = T.StructType([T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, the largest first, and their unit vectors as columns."""
    scale = np.abs(matrix).max() or 1.0
    exact = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    size = len(matrix)
    for _ in range(CORRECTIONS):
        skew = np.eye(size) - vectors.T @ vectors
        image = vectors.T @ exact @ vectors
        values = np.diag(image) / (1 - np.diag(skew))
        order = np.argsort(-values)
        vectors, values, skew, image = vectors[:, order], values[order], skew[np.ix_(order, order)], image[np.ix_(order, order)]
        apart = values[None, :] - values[:, None]
        # Closer eigenvalues than this can't be told apart by division, at first for want of precision and later for rounding.
        norm = np.linalg.norm(exact.astype(float))
        unsure = 2 * (np.linalg.norm((image - np.diag(values)).astype(float)) + norm * np.linalg.norm(skew.astype(float))) + CLOSE * norm
        close = np.abs(apart) <= unsure
        correction = np.where(close, skew / 2, (image + values * skew) / np.where(close, 1, apart))
        vectors = vectors + vectors @ correction
        for group in np.split(np.arange(size), np.flatnonzero(-np.diff(values) > unsure) + 1):
            if len(group) > 1:
                some = vectors[:, group]
                # Without their common value, what tells them apart fills the whole precision.
                rest = some.T @ (exact @ some - values[group].mean() * some)
                turn = np.linalg.eigh(((rest + rest.T) / 2 / (np.abs(rest).max() or 1)).astype(float))[1]
                vectors[:, group] = some @ turn[:, ::-1]
    return (values * scale).astype(float), vectors.astype(float)


class Spread(NamedTuple):
    """Number, sums and covariance of vectors, taken relative to a whole-numbered centre."""

    n: int
    centre: np.ndarray
    sums: np.ndarray
    covariance: np.ndarray


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def spread_of(vectors: DataFrame, size: int) -> Spread:
    """Sum up ``vector`` (arrays of ``size`` doubles, at least one row).

    Each task returns the upper half of one matrix of sums, and these are added
    in a grouped sum, so what reaches the driver depends on ``size`` alone. For
    whole numbers all sums are exact and don't depend on the order of rows.
    """
    centre = np.round(vectors.select(Summarizer.mean(array_to_vector("vector"))).first()[0].toArray())
    upper = np.triu_indices(size + 1)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = _rows(batch.column(0), size) - centre
            rows = np.hstack([np.ones((len(rows), 1)), rows])  # the first row of the products then holds number and sums
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), pa.array(total[upper])], names=SUMS.fieldNames())

    sums = vectors.select("vector").mapInArrow(summed, SUMS).groupBy("row", "column").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((size + 1, size + 1), np.longdouble)
    total[sums.column("row").to_numpy(), sums.column("column").to_numpy()] = sums.column("total").to_numpy()
    n, first = total[0, 0], total[0, 1:]
    products = np.triu(total[1:, 1:]) + np.triu(total[1:, 1:], 1).T
    return Spread(int(n), centre, first.astype(float), (products / n - np.outer(first / n, first / n)).astype(np.longdouble))


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The sum of (n * x - sums)^2 for each row, exactly; NULL beyond a long."""
    roughly = ((n * rows - sums) ** 2).sum(axis=1)
    exact = ((n * rows.astype(np.int64) - sums.astype(np.int64)) ** 2).sum(axis=1) if roughly.max(initial=0) < 2**62 else None
    if exact is not None:
        return pa.array(exact, pa.int64())
    whole = ([n * int(x) - int(s) for x, s in zip(row, sums)] for row in rows)
    exact = [sum(x * x for x in row) for row in whole]
    return pa.array([x if x < 2**63 else None for x in exact], pa.int64())


def whiten_vectors(vectors: DataFrame, id_column: str, vector_column: str, components: int = 8) -> DataFrame:
    """Project vectors of whole numbers on their first principal components, scaled to unit variance.

    ``vector_column`` is an array of doubles that hold whole numbers. Vectors that
    are NULL, empty, or hold NULL or non-finite entries take no part, nor do those
    of another length than most; of equally common lengths the smallest counts.
    Returns for each other row, repeated rows included, and each component, by
    falling variance: the id, ``component`` (from 1), ``n`` (rows that take part),
    ``deviation`` (exact squared distance of ``n`` times the vector from the sum of
    all, NULL beyond a long), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of all ``whitened`` is
    from the identity). Directions without variance are no components, so equal
    vectors give no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).filter(is_usable(F.col("vector")))
    commonest = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = commonest["size"] if commonest else 1
    usable = usable.filter(F.size("vector") == size)
    n, explained, scaled, centre, sums = 0, np.zeros(0), np.zeros((size, 0)), np.zeros(size), np.zeros(size)
    if commonest:
        n, centre, sums, covariance = spread_of(usable, size)
        values, directions = eigenvectors(covariance)
        kept = np.flatnonzero(values > values[0] * size * np.finfo(float).eps)[:components] if values[0] > 0 else []
        explained = values[kept] / float(np.trace(covariance))
        scaled = directions[:, kept] / np.sqrt(values[kept])

    @F.arrow_udf(PROJECTED)
    def projected(column: pa.Array) -> pa.Array:
        parts = []
        for start in range(0, len(column), ROWS_AT_ONCE):
            rows = _rows(column.slice(start, ROWS_AT_ONCE), size) - centre
            whitened = (rows - sums / n) @ scaled
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
            parts.append(pa.StructArray.from_arrays([_deviations(rows, n, sums), lists], names=PROJECTED.fieldNames()))
        return pa.chunked_array(parts, pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])).combine_chunks()

    stored = materialize(usable.select("id", projected("vector").alias("row")).select("id", "row.*"), new_run_folder(spark, "whitened"))
    places = [(i, j) for i in range(len(explained)) for j in range(i, len(explained))]
    value = [F.col("whitened")[i] for i in range(len(explained))]
    errors = [F.abs(F.covar_pop(value[i], value[j]) - float(i == j)) for i, j in places]
    error = stored.agg(F.array_max(F.array(*errors)).alias("error")).first()["error"] if places else None
    shares = F.array(*map(F.lit, explained.tolist())) if places else F.array().cast("array<double>")
    return stored.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
