"""Find near-duplicate vectors by cosine with int8 products and rigorous error bounds.

Every unit vector u is stored as s * q + e with an int8 vector q, a scale s and a
known error length |e|. The product of two vectors then differs from
s * s' * (q . q') by at most |e| |s'q'| + |sq| |e'| + |e| |e'|. Pairs that this
interval puts clearly on one side of the threshold are decided; the few others
are computed in full precision.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.graph import connected_components
from tillflow.llm.tiles import is_usable, meet, pack_blocks, unpack
from tillflow.session import materialize, new_run_folder

ROWS_AT_ONCE = 512

# Rounding of the estimate's own arithmetic in single precision, for each dimension.
ESTIMATE_SLACK = 2.4e-7

PAIRED = T.StructType([T.StructField("id", T.LongType()), T.StructField("other", T.LongType()), T.StructField("links", T.LongType())])


class Quantised:
    """A block of vectors as unit vectors and in int8 with error bounds."""

    def __init__(self, vectors: np.ndarray):
        largest = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / largest  # keeps the squares of very large and very small components in range
        self.units = scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))
        self.scale = np.abs(self.units).max(axis=1, keepdims=True) / 127
        whole = np.rint(self.units / self.scale).astype(np.int8)
        self.error = np.sqrt(((self.units - whole * self.scale) ** 2).sum(axis=1))
        self.length = np.sqrt(((whole * self.scale) ** 2).sum(axis=1))
        # Products of int8 vectors are whole numbers below 2**24 up to a thousand
        # dimensions, which single-precision matrix products give exactly.
        self.whole = whole.astype(np.float32)


def linked_pairs(a: Quantised, b: Quantised, threshold: float, rows: slice) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` (within ``rows``) and ``b`` of all pairs with a cosine of at least ``threshold``."""
    estimate = a.whole[rows] @ b.whole.T
    estimate *= a.scale[rows].astype(np.float32)
    estimate *= b.scale.T.astype(np.float32)
    slack = ESTIMATE_SLACK * (a.units.shape[1] + 8)
    most_a, most_b = a.error[rows].max(), b.error.max()
    widest = most_a * b.length.max() + a.length[rows].max() * most_b + most_a * most_b + slack
    i, j = np.nonzero(estimate >= threshold - widest)
    if not len(i):
        return i, j
    at = i + (rows.start or 0)
    bound = a.error[at] * b.length[j] + a.length[at] * b.error[j] + a.error[at] * b.error[j] + slack
    value = estimate[i, j].astype(np.float64)
    linked = value - bound >= threshold
    close = np.flatnonzero(~linked & (value + bound >= threshold))
    for start in range(0, len(close), 100_000):
        some = close[start : start + 100_000]
        linked[some] = np.einsum("ij,ij->i", a.units[at[some]], b.units[j[some]]) >= threshold
    return at[linked], j[linked]


class Forest:
    """Keeps, of many links between the nodes 0..n-1, only those that join components."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def joining(self, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            upper, first = np.unique(np.maximum(a, b), return_index=True)
            self.root[upper] = np.minimum(a, b)[first]
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
            yield i[first], j[first]


def near_duplicate_vectors(vectors: DataFrame, id_column: str, vector_column: str, threshold: float = 0.9) -> DataFrame:
    """Compare all vectors and group those linked by a cosine of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links, its own
    included) and ``kept`` (whether it is that smallest id). Vectors that are
    NULL, empty or zero, or hold a NULL or non-finite component, link with
    nothing, and so do vectors of different dimensions. Equal vectors are
    compared once and counted as often as they occur. Other columns play no part.
    """
    scratch = new_run_folder(vectors.sparkSession, "vector-dedup")
    vector = F.col(vector_column)
    usable = is_usable(vector) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.when(usable, vector.cast("array<double>")).alias("vector"))
    distinct = materialize(
        rows.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("extra")),
        f"{scratch}/distinct",
    )
    tiles = pack_blocks(distinct, [F.col("id")], f"{scratch}/tiles")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dimension, same = batch.column("dimension")[row].as_py(), batch.column("same")[row].as_py()
                ids, other_ids, copies, other_copies = (
                    unpack(batch.column(c), row, np.int64) for c in ("ids", "other_ids", "extra", "other_extra")
                )
                a, b = (Quantised(unpack(batch.column(c), row, np.float64).reshape(-1, dimension)) for c in ("vectors", "other_vectors"))
                links, other_links = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
                forest, edges = Forest(len(ids) + len(other_ids)), []
                if same:  # the two halves are the same nodes
                    forest.root[len(ids) :] = np.arange(len(ids))
                for start in range(0, len(ids), ROWS_AT_ONCE):
                    i, j = linked_pairs(a, b, threshold, slice(start, start + ROWS_AT_ONCE))
                    if same:
                        i, j = i[i != j], j[i != j]
                    np.add.at(links, i, other_copies[j])
                    if not same:
                        np.add.at(other_links, j, copies[i])
                    edges += [(ids[x], other_ids[y - len(ids)]) for x, y in forest.joining(i, j + len(ids))]
                counts = [(x[n > 0], x[n > 0], n[n > 0]) for x, n in ((ids, links), (other_ids, other_links))]
                found = [*counts, *((x, y, np.zeros(len(x), np.int64)) for x, y in edges)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=PAIRED.fieldNames())

    # Each tile meets itself and every later tile.
    pairs = meet(tiles, tiles.select(*(F.col(c).alias(f"other_{c}") for c in tiles.columns)), later_only=True)
    pairs = pairs.withColumn("same", F.col("block") == F.col("other_block")).drop("block", "other_block")
    found = materialize(pairs.mapInArrow(compared, PAIRED), f"{scratch}/found")
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.filter("id != other").select("id", "other"), f"{scratch}/components")
    groups = (
        distinct.join(counted, "id", "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("extra") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
