"""Connected components of link graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize


def connected_components(links: DataFrame, scratch: str) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of node ids. Large-star and small-star steps
    alternate until every component is a star around its smallest node: each
    node's links are moved to its smallest neighbour, first those to larger
    nodes, then those to smaller ones. Every round is stored under ``scratch``,
    so a lost executor costs one round at most. Returns ``node`` and
    ``component``; nodes without links to others don't appear.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = materialize(edges, f"{scratch}/links-0")
    mark, step = _fingerprint(edges), 0
    while True:
        step += 1
        edges = materialize(_small_star(_large_star(edges)), f"{scratch}/links-{step}")
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    # Summed as decimals, which can't overflow; the order of rows plays no part.
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    moved = both.join(smallest, "u").filter(F.col("v") > F.col("u"))
    return moved.select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(smallest, "u").filter(F.col("v") != F.col("least")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(smallest).distinct()
