"""Exact top-k search by inner product over vectors grouped by length.

Vectors are sorted by length and cut into buckets. A query that already knows k
products needs, in a bucket, at least a certain cosine to improve on them. If
not even the bucket's longest vector in the query's own direction would do, the
bucket is passed over. If the needed cosine is high, one coordinate excludes
most vectors; otherwise the length excludes the shorter ones. What is left is
multiplied out.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.tiles import is_usable, meet, pack_blocks, unpack
from tillflow.session import materialize, new_run_folder

# From this cosine on, the interval that a query's largest coordinate leaves is
# narrow enough to pay for looking vectors up one query at a time.
COORDINATE_PRUNING_FROM = 0.8
QUERIES_AT_ONCE = 512

# Tasks that share the buckets of one block of queries.
SHARDS = 64

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

FOUND = T.StructType([T.StructField(n, T.LongType()) for n in ("query_id", "vec_id", "score")])


def _products(queries: np.ndarray, vectors: np.ndarray, largest: float) -> np.ndarray:
    """Exact integer products; ``largest`` bounds them. Products beyond a long become its limits."""
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = whole(queries).dot(whole(vectors).T)
    return np.clip(exact, int(LOWEST), int(HIGHEST)).astype(np.int64)


class Bucket:
    """A block of integer vectors, the longest first, that queries are run against."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, best: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield query position, ids and scores of vectors that may be among its k best.

        ``best`` holds each query's k highest scores so far, the lowest first, and
        is brought up to date. Scores equal to the k-th are kept, as ids decide ties.
        """
        k = best.shape[1]
        lengths = np.sqrt((queries**2).sum(axis=1))
        # A little slack keeps rounding from excluding a vector that just reaches the score.
        needed = np.where(best[:, 0] > 0, best[:, 0] * (1 - 1e-9), -np.inf)
        reach = lengths * self.lengths[0]
        open_queries = np.flatnonzero(needed <= reach)
        # A query without k positive products may still be improved on from any direction.
        cosine = np.where(needed > 0, needed / np.maximum(reach, 1e-300), -1)
        if len(open_queries) and np.median(cosine[open_queries]) >= COORDINATE_PRUNING_FROM:
            groups = [(np.array([q]), self._by_coordinate(queries[q] / max(lengths[q], 1e-300), cosine[q])) for q in open_queries]
        else:
            groups = []
            for start in range(0, len(open_queries), QUERIES_AT_ONCE):
                some = open_queries[start : start + QUERIES_AT_ONCE]
                shortest = np.where(needed[some] > 0, needed[some] / np.maximum(lengths[some], 1e-300), 0).min()
                groups.append((some, np.arange(np.searchsorted(-self.lengths, -shortest, side="right"))))
        for some, candidates in groups:
            if not len(candidates):
                continue
            ids = self.ids[candidates]
            scores = _products(queries[some], self.vectors[candidates], lengths[some].max() * self.lengths[0])
            own = query_ids[some][:, None] == ids
            least = best[some, 0]
            if len(candidates) > k + 1:
                # The query itself may be among the candidates, hence k + 1.
                least = np.maximum(least, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
            rows, columns = np.nonzero((scores >= least[:, None]) & ~own)
            for row in np.unique(rows):
                at = columns[rows == row] if len(some) > 1 else columns
                order = np.lexsort((ids[at], -scores[row, at]))[:k]
                top = scores[row, at][order]
                q = some[row]
                best[q] = np.sort(np.concatenate([best[q], top]))[-k:]
                yield q, ids[at][order], top

    def _by_coordinate(self, direction: np.ndarray, cosine: float) -> np.ndarray:
        """Vectors whose coordinate, where the query's is largest, allows the needed cosine."""
        focus = int(np.argmax(np.abs(direction)))
        angle, opening = np.arccos(np.clip(direction[focus], -1, 1)), np.arccos(min(cosine, 1.0))
        low, high = np.cos(min(np.pi, angle + opening)) - 1e-9, np.cos(max(0.0, angle - opening)) + 1e-9
        at = self.directions[:, focus]
        return np.flatnonzero((at >= low) & (at <= high))


def top_products(
    vectors: DataFrame, id_column: str, vector_column: str, is_query: Column, k: int = 5, scale: float = 256.0
) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    Each component x becomes the integer floor(scale * x). Queries are the rows
    for which ``is_query`` holds; candidates are all rows but the query's own.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, fewer than k
    rows if there are fewer candidates; the smaller id wins a tie. Vectors that
    are NULL or empty or hold a NULL or non-finite component take no part, and
    vectors of different dimensions are never compared. Other columns play no
    part.
    """
    scratch = new_run_folder(vectors.sparkSession, "top-products")
    usable = vectors.filter(is_usable(F.col(vector_column))).select(
        F.col(id_column).cast("long").alias("id"),
        is_query.cast("long").alias("extra"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    buckets = pack_blocks(usable, [length.desc(), F.col("id")], f"{scratch}/vectors")
    queries = pack_blocks(usable.filter(F.col("extra") == 1), [length.desc(), F.col("id")], f"{scratch}/queries")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}  # of each block of queries, over the buckets that this task has seen
        for batch in batches:
            for row in range(batch.num_rows):
                dimension, block = batch.column("dimension")[row].as_py(), batch.column("other_block")[row].as_py()
                query_ids, ids = (unpack(batch.column(c), row, np.int64) for c in ("other_ids", "ids"))
                wanted, values = (
                    np.floor(scale * unpack(batch.column(c), row, np.float64).reshape(-1, dimension)) for c in ("other_vectors", "vectors")
                )
                scores = best.setdefault(block, np.full((len(query_ids), k), LOWEST))
                found = [
                    (np.full(len(some), query_ids[q]), some, top) for q, some, top in Bucket(ids, values).search(query_ids, wanted, scores)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=FOUND.fieldNames())

    # Every bucket meets every block of queries. A task takes its buckets in
    # order, the longest vectors first, so later ones can be passed over.
    pairs = meet(buckets.drop("extra"), queries.select(*(F.col(c).alias(f"other_{c}") for c in ("block", "dimension", "ids", "vectors"))))
    pairs = pairs.repartition("other_block", F.pmod("block", F.lit(SHARDS))).sortWithinPartitions("other_block", "block")
    found = materialize(pairs.mapInArrow(searched, FOUND), f"{scratch}/found")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
