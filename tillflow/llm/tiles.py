"""Pack vectors into blocks of a few thousand, one Spark row each, for matrix products inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.dimensional import dense_keys
from tillflow.session import materialize

BLOCK_ROWS = 4096

BLOCK = "number long, dimension int, ids binary, extra binary, vectors binary"


def is_usable(vector: Column) -> Column:
    """Whether a vector is present and holds only finite components, at least one of them."""
    infinite = F.lit(float("inf"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & sound, F.lit(False))


def pack_blocks(vectors: DataFrame, order: list[Column], scratch: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Store vectors as numbered blocks of up to ``rows`` vectors of one dimension.

    ``vectors`` has the columns ``id`` and ``extra`` (long) and ``vector`` (array of
    double). The blocks follow ``order``, so vectors close in it share a block.
    Each block holds its ids, extras and vectors as little-endian bytes
    (int64, int64, and float64 row by row) and a ``block`` number from 0. Their
    number depends on the vectors alone, not on how Spark partitions them.
    """

    def packed(vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("position").combine_chunks()
        row = {name: vectors.column(name)[:1] for name in ("number", "dimension")}
        for name, values, kind in (("ids", "id", np.int64), ("extra", "extra", np.int64)):
            row[name] = pa.array([vectors.column(values).to_numpy().astype(kind).tobytes()], pa.binary())
        components = pa.compute.list_flatten(vectors.column("vector"))
        return pa.table(row | {"vectors": pa.array([components.to_numpy().astype(np.float64).tobytes()], pa.binary())})

    numbered = dense_keys(vectors.select("id", "extra", "vector"), order, "position", f"{scratch}/numbered")
    placed = numbered.select("*", F.size("vector").alias("dimension"), F.floor((F.col("position") - 1) / rows).alias("number"))
    stored = materialize(placed.groupBy("number", "dimension").applyInArrow(packed, BLOCK), f"{scratch}/blocks")
    # Two numbers for each few thousand vectors: small enough for one sorted task.
    numbers = stored.select("number", "dimension", (F.row_number().over(Window.orderBy("number", "dimension")) - 1).alias("block"))
    return stored.join(numbers, ["number", "dimension"]).drop("number")


def unpack(column: pa.Array, k: int, kind: type) -> np.ndarray:
    """The numbers of one block."""
    return np.frombuffer(column[k].as_buffer(), kind)


def meet(blocks: DataFrame, others: DataFrame, later_only: bool = False) -> DataFrame:
    """Pair every block with every other block of its dimension, or only with itself and later ones.

    ``others`` must have renamed its columns with ``other_`` in front. Copies of the
    blocks are dealt to the others by number, so the pairs spread evenly.
    """
    last = others.agg(F.coalesce(F.max("other_block"), F.lit(-1))).first()[0]
    targets = F.sequence(F.col("block") if later_only else F.lit(0), F.lit(last))
    dealt = blocks.filter(F.lit(last >= 0)).withColumn("other_block", F.explode(targets))
    return dealt.join(others, "other_block").filter("dimension = other_dimension")
